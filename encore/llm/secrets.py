"""Credentials in documents, told apart by how many owners share them.

Patterns find everything that looks like a credential. A value that stands in
documents of several owners is an example that people copied; one that only a
single owner has is likely alive. The counts come from the whole corpus: the
values' hashes are grouped by owner and repository before they meet.

All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.columns import free_name, written
from encore.session import read_table

#: A line break in a key, also one written as an escape in a string literal.
BREAK = r"(?:\s|\\++[nrt]?+)"
KEY_END = r"-----END [A-Z ]*PRIVATE KEY-----"
#: All that stands between the first and last line of a private key.
KEY_BODY = rf"(?:[^-\s\\]++|{BREAK}++(?!-----END )|-(?!----(?:BEGIN|END) ))*+(?={BREAK}*+{KEY_END})"
#: The body of a key whose last line is missing: long runs of base64 and
#: lines of nothing else, quoted or not, after the fields of encrypted keys.
TORN_BODY = (
    rf"(?:(?:Proc-Type|DEK-Info):\x20?+[A-Za-z0-9,-]++{BREAK}++)*+"
    rf"""(?:(?:["'+,>]|{BREAK})*+(?:[A-Za-z0-9+/=]{{24,}}+|[A-Za-z0-9+/=]++(?=["'+,;\x20\t\r]*+(?:[\n\\]|\z))))*+"""
)

#: Kind, pattern, the group that is the credential, its least length, and the
#: group that follows it, if any. A match whose credential is shorter is
#: dropped. Order breaks ties between spans.
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        None,
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20, None),
    ("hex", r"[0-9a-f]{24,}", 0, 24, None),
    (
        "key_block",
        rf"-----BEGIN [A-Z ]*PRIVATE KEY-----{BREAK}*+({KEY_BODY}|{TORN_BODY})({BREAK}*+{KEY_END})?+",
        1,
        1,
        2,
    ),
)
BASE_KINDS = ("assign", "access", "hex")
SPAN = "array<struct<start:int,rank:int,stop:int,value_start:int,value_stop:int,value:string>>"


def _spans(
    matches: Column, text: Column, rank: int, pattern: str, group: int, least: int, after: int | None
) -> Column:
    """Where ``matches`` stand in ``text``, in code points.

    Splitting at the pattern gives the text between matches, so a match
    starts after all earlier gaps and matches. Values are hashed without
    line breaks, which only keys have: copies of a key may be wrapped anew.
    """
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    nothing = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPAN).alias("found"))

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        stop = start + F.length(pair["match"])
        value = F.regexp_extract(pair["match"], pattern, group)
        value_stop = stop if after is None else stop - F.length(F.regexp_extract(pair["match"], pattern, after))
        span = F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            stop.alias("stop"),
            (value_stop - F.length(value)).alias("value_start"),
            value_stop.alias("value_stop"),
            F.sha2(F.regexp_replace(value, BREAK, ""), 256).alias("value"),
        )
        more = F.when(F.length(value) >= least, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(stop.alias("at"), F.concat(F.coalesce(seen["found"], F.array().cast(SPAN)), more).alias("found"))

    return F.aggregate(pairs, nothing, step, lambda seen: seen["found"])


def find_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: every credential-like passage, by start."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    names = [f"_matches_{kind}" for kind, *_ in PATTERNS]
    out = docs.withColumns(
        {name: F.regexp_extract_all(body, F.lit(p), 0) for name, (_, p, *_) in zip(names, PATTERNS)}
    )
    found = [
        F.when(F.size(name) > 0, _spans(F.col(name), body, rank, *rule[1:])).otherwise(F.array().cast(SPAN))
        for rank, (name, rule) in enumerate(zip(names, PATTERNS))
    ]
    return out.withColumn("spans", F.array_sort(F.concat(*found))).drop(*names)


def ownership(found: DataFrame, shared_by: int) -> DataFrame:
    """Per credential hash: ``owners``, ``repositories`` and whether it is
    ``live``, that is, known to fewer than ``shared_by`` owners.

    Rows are first reduced to one per value, owner and repository, so a value
    that fills a large part of the corpus reaches the count as a few rows.
    """
    each = found.select("owner", "repository", F.explode("spans.value").alias("value")).distinct()
    of_owner = each.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return of_owner.groupBy("value").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")
    ).withColumn("live", F.col("owners") < shared_by)


def scan_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    owner: str = "source",
    repository: str = "source",
    shared_by: int = 3,
) -> DataFrame:
    """Per row of ``docs``: its id, ``text_hash``, ``spans`` and ``live_spans``.

    A span has ``start`` and ``stop`` in code points, the ``rank`` of its kind
    in ``PATTERNS``, where its ``value`` starts and stops and the value's hash.
    ``live_spans`` are those whose value fewer than ``shared_by`` owners have.
    Null and empty texts have none; null owners count as one owner; repeated
    rows each come out. An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        F.col(text).cast("string").alias("text"),
    )
    found = written(
        find_spans(rows).select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            "owner",
            "repository",
            F.xxhash64("text").alias("text_hash"),
            "spans",
        ),
        "secret-spans",
    )
    live = ownership(found, shared_by).where("live").select("value")
    spans = found.select("row", F.explode("spans").alias("span"))
    kept = (
        spans.join(live, F.col("span.value") == F.col("value"), "left_semi")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list("span")).alias("live_spans"))
    )
    return found.join(kept, "row", "left").select(
        F.col("id").alias(id_column),
        "text_hash",
        "spans",
        F.coalesce("live_spans", F.array().cast(SPAN)).alias("live_spans"),
    )


def redact_live(docs: DataFrame, mask: str = "[SECRET]", id_column: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """``docs``, same columns, with every live credential's value masked.

    Widely copied examples stay. Options are those of :func:`scan_secrets`.
    """
    key, text_hash, spans = (free_name(n, docs) for n in ("key", "text_hash", "live_spans"))
    live = (
        scan_secrets(docs, id_column, text, **how)
        .where(F.size("live_spans") > 0)
        .select(F.col(id_column).alias(key), F.col("text_hash").alias(text_hash), F.col("live_spans").alias(spans))
        .dropDuplicates([key, text_hash])
    )
    body = F.col(text)

    def step(seen: Column, span: Column) -> Column:
        start, stop = span["value_start"], span["value_stop"]
        before = F.concat(seen["out"], F.substring(body, seen["at"] + 1, start - seen["at"]), F.lit(mask))
        return F.struct(
            F.greatest(seen["at"], stop).alias("at"),
            F.when(start >= seen["at"], before).otherwise(seen["out"]).alias("out"),
        )

    by_value = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["value_start"].alias("value_start"), s["value_stop"].alias("value_stop")))
    )
    masked = F.aggregate(
        by_value,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        step,
        lambda seen: F.concat(seen["out"], F.substring(body, seen["at"] + 1, F.length(body))),
    )
    same = docs[id_column].eqNullSafe(F.col(key)) & (F.xxhash64(body) == F.col(text_hash))
    joined = docs.join(live, same, "left")
    return joined.select(
        *(F.when(F.col(spans).isNull(), body).otherwise(masked).alias(c) if c == text else docs[c] for c in docs.columns)
    )


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credential-like passages of every document, with how many look alive."""
    found = scan_secrets(read_table(spark, base_dir, "documents"))
    kinds = F.array(*(F.lit(kind) for kind, *_ in PATTERNS))
    written_out = lambda spans: F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["stop"].cast("string")),
        ),
        ",",
    )
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(BASE_KINDS)),
        F.sha2(written_out(base), 256).alias("base_sha256"),
        written_out(F.col("spans")).alias("spans"),
        F.size("live_spans").cast("long").alias("n_live"),
    )
