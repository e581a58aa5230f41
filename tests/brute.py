"""Plain-Python versions of the snapshot and feed queries, for small tables.

Each function reads the Parquet tables with pyarrow, walks the rows one by
one with the standard library (``json``, ``csv``, ``datetime``) and returns
the rows a query should return, as tuples in the query's column order. They
share no code with the Spark implementation.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
SNAP = re.compile(
    r"raw_data/to_processed/([0-9A-Za-z]{22})/snapshot_data_(\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2})\.json"
)
ISO = re.compile(r"(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})")
RELEASE = re.compile(r"(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?")


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def naive(ts: dt.datetime | None) -> dt.datetime | None:
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(UTC).replace(tzinfo=None)
    return ts


def stamp(path: str) -> tuple[str | None, dt.datetime | None]:
    m = SNAP.fullmatch(path)
    if not m:
        return None, None
    try:
        when = dt.datetime.strptime(m.group(2), "%Y-%m-%d_%H:%M:%S")
    except ValueError:
        return None, None
    return m.group(1), when


def parse_doc(body: str | None):
    if body is None:
        return False, None
    try:
        doc = json.loads(body)
    except ValueError:
        return False, None
    if not isinstance(doc, dict):
        return False, None
    return True, doc


def documents(base: str) -> dict[str, dict]:
    """Distinct snapshot-shaped paths with their parsed document."""
    out: dict[str, dict] = {}
    for row in table(base, "snapshot_files"):
        pid, when = stamp(row["path"])
        if pid is None or row["path"] in out:
            continue
        ok, doc = parse_doc(row["body"])
        items = doc.get("items") if ok else None
        total = doc.get("total") if ok else None
        out[row["path"]] = {
            "path": row["path"],
            "playlist_id": pid,
            "captured_at": when,
            "parsed": ok,
            "items": items if isinstance(items, list) else None,
            "total": total if isinstance(total, int) else None,
        }
    return out


def valid(base: str) -> list[dict]:
    return [d for d in documents(base).values() if d["items"] is not None]


def iso_instant(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    try:
        local = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if m.group(3):
        local = local.replace(microsecond=int((m.group(3)[1:] + "000000")[:6]))
    zone = m.group(4)
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        local -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return local


def release(text: str | None) -> tuple[bool, dt.date | None]:
    """(valid, date) of a release date text."""
    if text is None:
        return True, None
    m = RELEASE.fullmatch(text)
    if not m:
        return False, None
    if m.group(1) == "0000":
        return True, None
    try:
        return True, dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return False, None


def _get(d, *keys):
    for k in keys:
        if not isinstance(d, dict):
            return None
        d = d.get(k)
    return d


def first_album_artist(track) -> str | None:
    artists = _get(track, "album", "artists") or []
    return artists[0].get("id") if artists else None


def longer(v, n):
    return v is not None and len(v) > n


def item_reasons(item) -> list[str]:
    track = item.get("track")
    reasons = set()
    if track is None:
        reasons.add("null_track")
    else:
        album = track.get("album") or {}
        if track.get("id") is None or album.get("id") is None or first_album_artist(track) is None:
            reasons.add("null_key")
        ids = [track.get("id"), album.get("id"), first_album_artist(track)]
        texts = [track.get("name"), album.get("name"), _get(track, "external_urls", "web"),
                 _get(album, "external_urls", "web")]
        for a in track.get("artists") or []:
            ids.append(a.get("id"))
            texts += [a.get("name"), a.get("href")]
        if any(longer(i, 22) for i in ids) or any(longer(t, 100) for t in texts):
            reasons.add("too_long")
        ok, _ = release(album.get("release_date"))
        if not ok:
            reasons.add("bad_date")
    if item.get("added_at") is not None and iso_instant(item["added_at"]) is None:
        reasons.add("bad_timestamp")
    return sorted(reasons)


def quarantine(base: str) -> list[tuple]:
    out = []
    seen = set()
    docs = documents(base)
    for row in table(base, "snapshot_files"):
        p = row["path"]
        if p in seen:
            continue
        seen.add(p)
        if p not in docs:
            out.append((p, None, ("not_snapshot_file",)))
            continue
        d = docs[p]
        if not d["parsed"]:
            out.append((p, None, ("malformed_json",)))
        elif d["items"] is None:
            out.append((p, None, ("no_items",)))
        else:
            for pos, item in enumerate(d["items"]):
                r = item_reasons(item)
                if r:
                    out.append((p, pos, tuple(r)))
    return out


def accepted(base: str) -> list[tuple[dict, int, dict]]:
    out = []
    for d in valid(base):
        for pos, item in enumerate(d["items"]):
            if not item_reasons(item):
                out.append((d, pos, item))
    return out


def extract_songs(base: str) -> list[tuple]:
    rows = []
    for d, pos, item in accepted(base):
        t = item["track"]
        rows.append((
            d["path"], pos, t.get("id"), t.get("name"), t.get("duration_ms"),
            _get(t, "external_urls", "web"), t.get("popularity"),
            iso_instant(item.get("added_at")), _get(t, "album", "id"), first_album_artist(t),
        ))
    return rows


def extract_albums(base: str) -> list[tuple]:
    rows = []
    for d, pos, item in accepted(base):
        a = item["track"].get("album") or {}
        rows.append((d["path"], pos, a.get("id"), a.get("name"), release(a.get("release_date"))[1],
                     a.get("total_tracks"), _get(a, "external_urls", "web")))
    return rows


def extract_artists(base: str) -> list[tuple]:
    rows = []
    for d, pos, item in accepted(base):
        for k, a in enumerate(item["track"].get("artists") or []):
            rows.append((d["path"], pos, k, a.get("id"), a.get("name"), a.get("href")))
    return rows


def explode_items(base: str) -> list[tuple]:
    rows = []
    for d in valid(base):
        for pos, item in enumerate(d["items"]):
            t = item.get("track") or {}
            rows.append((
                d["path"], d["captured_at"], pos, item.get("added_at"), t.get("id"), t.get("name"),
                t.get("duration_ms"), t.get("popularity"), _get(t, "album", "id"),
                first_album_artist(t) if t else None, len(t.get("artists") or []),
            ))
    return rows


def raw_json_scan(base: str) -> list[tuple]:
    return [
        (d["path"], d["playlist_id"], d["captured_at"], d["parsed"],
         len(d["items"]) if d["items"] is not None else None, d["total"])
        for d in documents(base).values()
    ]


def by_playlist(base: str) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for d in valid(base):
        groups[d["playlist_id"]].append(d)
    for g in groups.values():
        g.sort(key=lambda d: d["captured_at"])
    return groups


def track_set(d) -> set[str]:
    return {_get(i, "track", "id") for i in d["items"]} - {None}


def membership_intervals(base: str) -> list[tuple]:
    rows = []
    for pid, snaps in by_playlist(base).items():
        open_runs: dict[str, list] = {}
        for d in snaps:
            present = track_set(d)
            for t in list(open_runs):
                if t not in present:
                    first, last, n = open_runs.pop(t)
                    rows.append((pid, t, first, last, n))
            for t in present:
                if t in open_runs:
                    open_runs[t][1] = d["captured_at"]
                    open_runs[t][2] += 1
                else:
                    open_runs[t] = [d["captured_at"], d["captured_at"], 1]
        for t, (first, last, n) in open_runs.items():
            rows.append((pid, t, first, last, n))
    return rows


def entries_and_exits(base: str) -> list[tuple]:
    rows = []
    for pid, snaps in by_playlist(base).items():
        for prev, cur in zip(snaps, snaps[1:]):
            a, b = track_set(prev), track_set(cur)
            rows += [(pid, cur["captured_at"], t, "entered") for t in b - a]
            rows += [(pid, cur["captured_at"], t, "exited") for t in a - b]
    return rows


def positions(d) -> dict[str, int]:
    out = {}
    for pos, item in enumerate(d["items"]):
        t = _get(item, "track", "id")
        if t is not None and t not in out:
            out[t] = pos
    return out


def position_moves(base: str) -> list[tuple]:
    rows = []
    for pid, snaps in by_playlist(base).items():
        for prev, cur in zip(snaps, snaps[1:]):
            a, b = positions(prev), positions(cur)
            for t in a.keys() & b.keys():
                rows.append((pid, cur["captured_at"], t, a[t], b[t], a[t] - b[t]))
    return rows


def unchanged_snapshots(base: str) -> list[tuple]:
    rows = []
    for pid, snaps in by_playlist(base).items():
        lists = [[_get(i, "track", "id") for i in d["items"]] for d in snaps]
        same = sum(1 for x, y in zip(lists, lists[1:]) if x == y)
        rows.append((pid, len(snaps), same))
    return rows


def latest_playlist_contents(base: str) -> list[tuple]:
    rows = []
    for pid, snaps in by_playlist(base).items():
        d = snaps[-1]
        for pos, item in enumerate(d["items"]):
            t = item.get("track") or {}
            rows.append((pid, d["captured_at"], pos, t.get("id"), t.get("name"), t.get("popularity")))
    return rows


def playlist_overlap(base: str, k: int = 5) -> list[tuple]:
    sets = {pid: track_set(snaps[-1]) for pid, snaps in by_playlist(base).items()}
    rows = []
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = len(sets[a] & sets[b])
            if shared >= k:
                union = len(sets[a] | sets[b])
                rows.append((a, b, shared, union, shared / union))
    return rows


def _entries(base: str):
    for d in valid(base):
        for pos, item in enumerate(d["items"]):
            t = item.get("track") or {}
            if t.get("id") is not None:
                yield d, pos, t


def utc_date(ts: dt.datetime) -> dt.date:
    return ts.date()


def track_daily_popularity(base: str) -> list[tuple]:
    groups = defaultdict(lambda: [set(), []])
    for d, _, t in _entries(base):
        g = groups[(t["id"], utc_date(d["captured_at"]))]
        g[0].add(d["path"])
        if t.get("popularity") is not None:
            g[1].append(t["popularity"])
    rows = []
    for (tid, day), (paths, pops) in groups.items():
        rows.append((tid, day, len(paths), min(pops) if pops else None, max(pops) if pops else None,
                     sum(pops) / len(pops) if pops else None))
    return rows


def monthly_distinct_tracks(base: str) -> list[tuple]:
    groups = defaultdict(lambda: [set(), set(), set(), set()])
    for d in valid(base):
        m = utc_date(d["captured_at"]).replace(day=1)
        g = groups[m]
        g[0].add(d["path"])
        g[1].add(d["playlist_id"])
        for item in d["items"]:
            t = item.get("track") or {}
            if t.get("id") is None:
                continue
            g[2].add(t["id"])
            for a in t.get("artists") or []:
                if a.get("id") is not None:
                    g[3].add(a["id"])
    return [(m, len(a), len(b), len(c), len(e)) for m, (a, b, c, e) in groups.items()]


def track_attribute_drift(base: str) -> list[tuple]:
    groups = defaultdict(list)
    for d, pos, t in _entries(base):
        groups[t["id"]].append(((d["captured_at"], d["path"], pos), t.get("name"), t.get("duration_ms")))
    rows = []
    for tid, es in groups.items():
        names = {e[1] for e in es} - {None}
        durs = {e[2] for e in es} - {None}
        if len(names) >= 2 or len(durs) >= 2:
            es.sort(key=lambda e: e[0])
            rows.append((tid, len(names), len(durs), es[0][1], es[-1][1]))
    return rows


def playlist_size_over_time(base: str) -> list[tuple]:
    groups = defaultdict(list)
    for d in valid(base):
        groups[(d["playlist_id"], utc_date(d["captured_at"]))].append(d)
    rows = []
    for (pid, day), ds in groups.items():
        totals = [d["total"] for d in ds if d["total"] is not None]
        last = max(ds, key=lambda d: d["captured_at"])["total"]
        rows.append((pid, day, len(ds), min(totals) if totals else None,
                     max(totals) if totals else None, last))
    return rows


def truncated_first_pages(base: str) -> list[tuple]:
    return [
        (d["path"], d["playlist_id"], d["captured_at"], d["total"], len(d["items"]),
         d["total"] - len(d["items"]))
        for d in valid(base) if d["total"] is not None and d["total"] > len(d["items"])
    ]


def missing_hourly_snapshots(base: str) -> list[tuple]:
    hourly = {p["playlist_id"] for p in table(base, "playlists") if p["poll_minutes"] == 60}
    rows = []
    for pid, snaps in by_playlist(base).items():
        if pid not in hourly or len(snaps) < 2:
            continue
        hours = {d["captured_at"].replace(minute=0, second=0, microsecond=0) for d in snaps}
        h, last = min(hours), max(hours)
        while h <= last:
            if h not in hours:
                rows.append((pid, h))
            h += dt.timedelta(hours=1)
    return rows


def snapshot_landing_lag(base: str) -> list[tuple]:
    landed: dict[str, dt.datetime] = {}
    for row in table(base, "snapshot_files"):
        pid, when = stamp(row["path"])
        if pid is None:
            continue
        t = naive(row["landed_at"])
        landed[row["path"]] = min(landed.get(row["path"], t), t)
    groups = defaultdict(list)
    for p, t in landed.items():
        when = stamp(p)[1]
        groups[when.date()].append(int((t - when).total_seconds() // 1))
    rows = []
    for day, lags in groups.items():
        lags.sort()
        rows.append((day, len(lags), sum(1 for x in lags if x > 3600), max(lags),
                     lags[(len(lags) - 1) // 2]))
    return rows


def release_to_playlist_delay(base: str) -> list[tuple]:
    groups = defaultdict(list)
    for d, pos, item in accepted(base):
        a = item["track"]["album"]
        groups[a["id"]].append(((d["captured_at"], d["path"], pos), release(a.get("release_date"))[1]))
    rows = []
    for aid, es in groups.items():
        es.sort(key=lambda e: e[0])
        rd = es[-1][1]
        if rd is None:
            continue
        first = es[0][0][0]
        rows.append((aid, rd, first, (first.date() - rd).days))
    return rows


def artist_monthly_slot_share(base: str) -> list[tuple]:
    slots = defaultdict(int)
    totals = defaultdict(int)
    for d, _, item in accepted(base):
        m = utc_date(d["captured_at"]).replace(day=1)
        slots[(m, first_album_artist(item["track"]))] += 1
        totals[m] += 1
    return [(m, a, n, n / totals[m]) for (m, a), n in slots.items()]


def track_artists(base: str) -> dict[str, set[str]]:
    sets = defaultdict(set)
    for _, _, item in accepted(base):
        t = item["track"]
        for a in t.get("artists") or []:
            if a.get("id") is not None:
                sets[t["id"]].add(a["id"])
    return sets


def co_credited_artists(base: str) -> list[tuple]:
    pairs = defaultdict(int)
    for artists in track_artists(base).values():
        ordered = sorted(artists)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                pairs[(a, b)] += 1
    return [(a, b, n) for (a, b), n in pairs.items()]


def artist_collaboration_clusters(base: str) -> list[tuple]:
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for artists in track_artists(base).values():
        for a in artists:
            parent.setdefault(a, a)
        ordered = sorted(artists)
        for b in ordered[1:]:
            ra, rb = find(ordered[0]), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    rows = []
    for group in members.values():
        smallest = min(group)
        rows += [(a, smallest, len(group)) for a in group]
    return rows


def parse_release_date(base: str) -> list[tuple]:
    texts = set()
    for d in valid(base):
        for item in d["items"]:
            rd = _get(item, "track", "album", "release_date")
            if rd is not None:
                texts.add(rd)
    return [(t, release(t)[1], release(t)[0]) for t in texts]


def parse_added_at(base: str) -> list[tuple]:
    texts = {i.get("added_at") for d in valid(base) for i in d["items"]} - {None}
    return [(t, iso_instant(t), iso_instant(t) is not None) for t in texts]


FEED = re.compile(
    r"transformed_data/(?:songs_data/(song)|album_data/(album)|artist_data/(artist))"
    r"_transformed_(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})\.csv"
)


def feed_entity(path: str):
    m = FEED.fullmatch(path)
    if not m:
        return None, None
    try:
        when = dt.datetime.strptime(m.group(4), "%Y-%m-%d_%H-%M-%S")
    except ValueError:
        return None, None
    return m.group(1) or m.group(2) or m.group(3), when


def pattern_file_scan(base: str) -> list[tuple]:
    rows = []
    for r in table(base, "feed_files"):
        e, when = feed_entity(r["path"])
        rows.append((r["path"], e, when, e is not None))
    return rows


def csv_records(base: str) -> list[tuple]:
    """(source_file, entity, file_row, fields) with Python's csv module."""
    rows = []
    for r in table(base, "feed_files"):
        e, _ = feed_entity(r["path"])
        if e is None:
            continue
        reader = csv.reader(io.StringIO(r["body"], newline=""))
        records = list(reader)
        for k, rec in enumerate(records[1:]):
            # A blank line is one record holding one empty field.
            rec = rec or [""]
            rows.append((r["path"], e, k, tuple(f if f != "" else None for f in rec)))
    return rows


def csv_feed_scan(base: str) -> list[tuple]:
    return [(p, k, len(f), f) for p, _, k, f in csv_records(base)]


WHOLE = re.compile(r"[+-]?\d+(?:\.0*)?")
FEED_TS = re.compile(r"(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})(\.\d+)?([+-]\d{2}:\d{2})?")


def whole(v):
    if v is None:
        return True, None
    if not WHOLE.fullmatch(v):
        return False, None
    return True, int(v.split(".")[0])


def feed_ts(v):
    if v is None:
        return True, None
    m = FEED_TS.fullmatch(v)
    if not m:
        return False, None
    try:
        t = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False, None
    if m.group(3):
        t = t.replace(microsecond=int((m.group(3)[1:] + "000000")[:6]))
    if m.group(4):
        sign = 1 if m.group(4)[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(m.group(4)[1:3]), minutes=int(m.group(4)[4:6]))
    return True, t


def judged_feed(base: str) -> list[tuple]:
    """(source_file, file_row, entity, reasons, typed values)."""
    out = []
    for path, e, k, f in csv_records(base):
        n = {"song": 8, "album": 5, "artist": 3}[e]
        if len(f) != n:
            out.append((path, k, e, ("wrong_field_count",), None))
            continue
        reasons = set()
        if e == "song":
            sid, name, dur, url, pop, added, aid, rid = f
            if sid is None:
                reasons.add("null_key")
            if longer(sid, 22) or longer(aid, 22) or longer(rid, 22) or longer(name, 100) or longer(url, 100):
                reasons.add("too_long")
            ok_d, dur_v = whole(dur)
            ok_p, pop_v = whole(pop)
            if not (ok_d and ok_p):
                reasons.add("bad_number")
            ok_t, added_v = feed_ts(added)
            if not ok_t:
                reasons.add("bad_timestamp")
            values = (sid, name, dur_v, url, pop_v, added_v, aid, rid)
        elif e == "album":
            aid, name, rd, tracks, url = f
            if aid is None:
                reasons.add("null_key")
            if longer(aid, 22) or longer(name, 100) or longer(url, 100):
                reasons.add("too_long")
            ok_n, tracks_v = whole(tracks)
            if not ok_n:
                reasons.add("bad_number")
            text = rd[:-9] if rd is not None and rd.endswith(" 00:00:00") else rd
            ok_r, rd_v = release(text)
            if not ok_r:
                reasons.add("bad_date")
            values = (aid, name, rd_v, tracks_v, url)
        else:
            rid, name, url = f
            if rid is None:
                reasons.add("null_key")
            if longer(rid, 22) or longer(name, 100) or longer(url, 100):
                reasons.add("too_long")
            values = (rid, name, url)
        out.append((path, k, e, tuple(sorted(reasons)), values))
    return out


def load_staging(base: str, entity: str) -> list[tuple]:
    return [(p, k, *v) for p, k, e, r, v in judged_feed(base) if e == entity and not r]


def reject_feed_rows(base: str) -> list[tuple]:
    return [(p, k, e, r) for p, k, e, r, v in judged_feed(base) if r]


def snapshot_stamp_from_path(base: str) -> list[tuple]:
    rows = []
    for p in {r["path"] for r in table(base, "snapshot_files")}:
        m = re.match(r"raw_data/to_processed/([^/]*)/", p)
        pid = m.group(1) if m and re.fullmatch(r"[0-9A-Za-z]{22}", m.group(1)) else None
        name = p.rsplit("/", 1)[-1]
        sm = re.match(r"snapshot_data_(\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2})", name)
        when = None
        if sm:
            try:
                when = dt.datetime.strptime(sm.group(1), "%Y-%m-%d_%H:%M:%S")
            except ValueError:
                when = None
        named = re.fullmatch(r"snapshot_data_\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2}\.json", name) is not None
        rows.append((p, pid, when, named and pid is not None and when is not None))
    return rows


def duplicate_notifications(base: str) -> list[tuple]:
    groups = defaultdict(list)
    for r in table(base, "snapshot_files"):
        groups[r["path"]].append(r)
    rows = []
    for p, rs in groups.items():
        if len(rs) >= 2:
            landed = [naive(r["landed_at"]) for r in rs]
            rows.append((p, len(rs), min(landed), max(landed), len({r["body"] for r in rs}) == 1))
    return rows


def monthly_track_rank(base: str, top: int = 20) -> list[tuple]:
    groups = defaultdict(list)
    for d, _, t in _entries(base):
        if t.get("popularity") is not None:
            groups[(utc_date(d["captured_at"]).replace(day=1), t["id"])].append(t["popularity"])
    by_month = defaultdict(list)
    for (m, tid), pops in groups.items():
        by_month[m].append((tid, sum(pops) / len(pops), len(pops)))
    rows = []
    for m, tracks in by_month.items():
        levels = sorted({round(a, 9) for _, a, _ in tracks}, reverse=True)
        rank = {a: i + 1 for i, a in enumerate(levels)}
        for tid, a, n in tracks:
            if rank[round(a, 9)] <= top:
                rows.append((m, tid, a, n, rank[round(a, 9)]))
    return rows


def popularity_week_over_week(base: str) -> list[tuple]:
    groups = defaultdict(list)
    for d, _, t in _entries(base):
        if t.get("popularity") is not None:
            day = utc_date(d["captured_at"])
            groups[(t["id"], day - dt.timedelta(days=day.weekday()))].append(t["popularity"])
    by_track = defaultdict(list)
    for (tid, week), pops in groups.items():
        by_track[tid].append((week, sum(pops) / len(pops)))
    rows = []
    for tid, weeks in by_track.items():
        weeks.sort()
        prev = None
        for week, avg in weeks:
            rows.append((tid, week, avg, prev[0] if prev else None, avg - prev[1] if prev else None))
            prev = (week, avg)
    return rows


def hourly_chart_top10(base: str, top: int = 10) -> list[tuple]:
    latest = {}
    for d in valid(base):
        hour = d["captured_at"].replace(minute=0, second=0, microsecond=0)
        key = (d["playlist_id"], hour)
        if key not in latest or d["captured_at"] > latest[key]["captured_at"]:
            latest[key] = d
    rows = []
    for (pid, hour), d in latest.items():
        for pos, item in enumerate(d["items"][:top]):
            rows.append((pid, hour, pos, d["captured_at"], _get(item, "track", "id")))
    return rows


def fact_from_raw(base: str) -> list[tuple]:
    """First song row per (song, album, artist) in arrival order."""
    first = {}
    for d, pos, item in sorted(accepted(base), key=lambda e: (e[0]["captured_at"], e[0]["path"], e[1])):
        t = item["track"]
        key = (t.get("id"), _get(t, "album", "id"), first_album_artist(t))
        if None in key or key in first:
            continue
        first[key] = (t.get("popularity"), t.get("duration_ms"), iso_instant(item.get("added_at")))
    return [(*k, *v) for k, v in first.items()]


def album_feed(base: str) -> list[tuple]:
    """Per album id, the first extracted album row in arrival order."""
    first = {}
    ordered = sorted(accepted(base), key=lambda e: (e[0]["captured_at"], e[0]["path"], e[1]))
    for d, pos, item in ordered:
        a = item["track"]["album"]
        if a["id"] not in first:
            first[a["id"]] = (a["id"], a.get("name"), release(a.get("release_date"))[1],
                              a.get("total_tracks"), _get(a, "external_urls", "web"))
    return list(first.values())


def artist_feed(base: str) -> list[tuple]:
    """Per non-null artist id, the first credit in arrival order."""
    first = {}
    ordered = sorted(accepted(base), key=lambda e: (e[0]["captured_at"], e[0]["path"], e[1]))
    for d, pos, item in ordered:
        for a in item["track"].get("artists") or []:
            if a.get("id") is not None and a["id"] not in first:
                first[a["id"]] = (a["id"], a.get("name"), a.get("href"))
    return list(first.values())


def track_audience_reach(base: str) -> list[tuple]:
    followers = {p["playlist_id"]: p["follower_count"] for p in table(base, "playlists")}
    groups = defaultdict(set)
    for d, _, t in _entries(base):
        groups[(utc_date(d["captured_at"]).replace(day=1), t["id"])].add(d["playlist_id"])
    rows = []
    for (m, tid), pids in groups.items():
        counts = [followers.get(p) for p in pids if followers.get(p) is not None]
        rows.append((m, tid, len(pids), sum(counts) if counts else None))
    return rows


def playlist_release_freshness(base: str, days: int = 365) -> list[tuple]:
    groups = defaultdict(lambda: [0, 0, 0])
    for d, _, item in accepted(base):
        g = groups[(d["playlist_id"], utc_date(d["captured_at"]).replace(day=1))]
        g[0] += 1
        released = release(item["track"]["album"].get("release_date"))[1]
        if released is not None:
            g[1] += 1
            age = (utc_date(d["captured_at"]) - released).days
            if 0 <= age < days:
                g[2] += 1
    return [(p, m, e, dated, fresh, fresh / dated if dated else None) for (p, m), (e, dated, fresh) in groups.items()]
