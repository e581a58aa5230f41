"""The corpus pipeline and the query functions on small tables. Texts and credentials are made up."""

from __future__ import annotations

import hashlib
import os
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from encore.llm import decontaminate, packing, phrases, secrets, simhash, substrings

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
HELPERS = ["key", "text_hash", "live_spans", "score", "row"]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Tables with nulls, repeated rows and columns called like helpers."""
    random = np.random.default_rng(9)
    words = [f"plain{i}" for i in range(300)]
    prose = lambda n: " ".join(random.choice(words, n))
    item = " ".join(f"quiz{i}" for i in range(14))
    same = prose(80)
    texts = [prose(60) for _ in range(60)] + ["BUY!! $$$ " * 20 + str(i) for i in range(30)]
    texts += [same, same, same + " more", None, None, "", prose(30) + " " + item + " end", "password=hunter2secret " + prose(40)]
    rows = [(i, t, "en", f"s{i % 5}", len(t or ""), *["x"] * len(HELPERS)) for i, t in enumerate(texts)]
    rows.append(rows[0])
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{h} string" for h in HELPERS)
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, base):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]


def test_every_stage_keeps_clean_documents_and_columns(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, texts, kept = docs.columns, dict(documents(spark, base)), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, base)
        assert out.columns == columns, name
        kept[name] = {r.doc_id: r.text for r in out.collect()}
    assert set(kept["quality"]) >= set(range(60)) and not set(kept["quality"]) & set(range(60, 90))
    assert set(kept["near_duplicates"]) >= set(range(60)) | {90, 93} and not set(kept["near_duplicates"]) & {91, 94, 95}
    assert set(texts) - set(kept["decontamination"]) == {96}
    assert kept["secrets"][97] == texts[97].replace("hunter2secret", "[SECRET]")
    assert {i: t for i, t in kept["secrets"].items() if i != 97} == {i: t for i, t in texts.items() if i != 97}


def test_pipeline_runs_whole_and_on_an_empty_table(spark, base, tmp_path):
    packed = corpus_pipeline.run(spark, base)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids >= set(range(60)) and not ids & {*range(60, 90), 91, 96}
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{base}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_packed_pieces_join_to_the_tokens(spark, base):
    whole, pieces = Tokenizer.from_file(BPE), defaultdict(list)
    for r in packing.packed_documents(spark, base).where("doc_id > 0").collect():
        pieces[r.doc_id].append(r)
    for i, text in dict(documents(spark, base)).items():
        if i == 0:  # stands there twice
            continue
        ids = array("I", whole.encode(text or "", add_special_tokens=False).ids + [1])
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            part = ids[at : at + r.length]
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part.tobytes()), len(ids))
            at += r.length
        assert at == len(ids)


def test_digests_of_hits_and_removals(spark, base):
    texts = dict(documents(spark, base))
    found = {r.doc_id: r for r in decontaminate.contaminated_documents(spark, base).collect()}
    one, none = (hashlib.sha256(t).hexdigest() for t in (b"1", b""))
    assert all(tuple(r)[2:] == ((14, 1, one, True) if i == 96 else (0, 0, none, False)) for i, r in found.items())
    spans = secrets.secrets_in_documents(spark, base).where("doc_id = 97").first()
    want = hashlib.sha256(b"assign:0:22").hexdigest()
    assert (spans.n_assign, spans.n_access, spans.n_hex, spans.base_sha256) == (1, 0, 0, want)
    rows = documents(spark, base)
    for query, split, length, join in (
        (substrings.documents_without_repeated_bytes, lambda b: [b[i : i + 1] for i in range(len(b))], 200, b""),
        (phrases.documents_without_repeated_passages, bytes.split, 35, b" "),
    ):
        units = [tuple(split((t or "").encode())) for _, t in rows]
        seen = Counter(u[i : i + length] for u in units for i in range(len(u) - length + 1))
        want = Counter()
        for (doc, _), u in zip(rows, units):
            gone = {j for i in range(len(u) - length + 1) if seen[u[i : i + length]] > 1 for j in range(i, i + length)}
            kept = join.join(x for j, x in enumerate(u) if j not in gone)
            want[doc, len(u), len(gone), hashlib.sha256(kept).hexdigest()] += 1
        got = query(spark, base)
        assert Counter((r[0], r[1], r.n_removed, r.kept_sha256) for r in got.collect()) == want
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_documents(spark, base).collect()}
    assert groups[91] == 90 and groups[94] == groups[95] == 93 and texts[93] is None
