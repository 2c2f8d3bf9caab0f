"""Plain-Python versions of the jobs, one record at a time, used as test oracles.

They read the same Parquet tables with PyArrow and follow the job definitions
literally, with no Spark involved, so a difference points at the Spark plan.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

ALLOWED = ("red", "green", "blue")
FIELDS = ("name", "amount", "timestamp")
DECIMAL_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
LOCAL_DT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.([0-9]{1,9}))?)?")


def _naive_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def load(data_dir: str, table: str) -> list[dict]:
    """Rows of one table; timestamps as naive UTC, as Spark returns them in a UTC session."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [{k: _naive_utc(v) for k, v in r.items()} for r in rows]


def records(source, table: str) -> list[dict]:
    """Rows of ``table`` from a data folder, or ``source`` itself when it is a list of rows."""
    return source if isinstance(source, list) else load(source, table)


def distinct(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def text(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", "replace")


def java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def seq(r: dict):
    return (r["timestamp"], r["partition"], r["offset"])


# ---------------------------------------------------------------- words

def word_count(data_dir: str) -> dict[str, int]:
    counts: Counter = Counter()
    for r in distinct(load(data_dir, "line_records")):
        if r["value"] is not None:
            counts.update(java_split(text(r["value"]).lower(), " "))
    return dict(counts)


def line_tokens(data_dir: str) -> set:
    out = set()
    for r in distinct(load(data_dir, "line_records")):
        if r["value"] is not None:
            for i, w in enumerate(java_split(text(r["value"]).lower(), " ")):
                out.add((r["partition"], r["offset"], i, w))
    return out


# ---------------------------------------------------------------- votes

def parse_vote(value: bytes | None):
    if value is None:
        return None, None, None, "null_value"
    t = text(value)
    fields = java_split(t, ",")
    if "," not in t:
        reason = "no_comma"
    elif len(fields) < 2:
        reason = "missing_field"
    elif fields[1].lower() not in ALLOWED:
        reason = "colour_not_allowed"
    else:
        reason = None
    if len(fields) >= 2:
        return fields[0], fields[0].lower(), fields[1].lower(), reason
    return None, None, None, reason


def valid_votes(data_dir: str, cased: bool = False) -> list[tuple]:
    out = []
    for r in distinct(records(data_dir, "vote_records")):
        raw, user, colour, reason = parse_vote(r["value"])
        if reason is None:
            out.append((seq(r), raw if cased else user, colour, r))
    out.sort(key=lambda v: v[0])
    return out


def preference_counts(data_dir: str, cased: bool = False, as_of=None) -> dict[str, int]:
    current = {}
    seen = set()
    as_of = _naive_utc(as_of)
    for s, user, colour, r in valid_votes(data_dir, cased):
        if as_of is not None and r["timestamp"] > as_of:
            continue
        current[user] = colour
        seen.add(colour)
    counts = Counter(current.values())
    return {c: counts.get(c, 0) for c in seen}


def preference_changelog(data_dir: str) -> set:
    current, counts, out = {}, Counter(), set()
    for s, user, colour, r in valid_votes(data_dir):
        if user in current:
            old = current[user]
            counts[old] -= 1
            out.add((r["timestamp"], r["partition"], r["offset"], 0, old, counts[old]))
        counts[colour] += 1
        current[user] = colour
        out.add((r["timestamp"], r["partition"], r["offset"], 1, colour, counts[colour]))
    return out


def current_preferences(data_dir: str) -> set:
    best, n = {}, Counter()
    for s, user, colour, r in valid_votes(data_dir):
        best[user] = (colour, r["partition"], r["offset"], r["timestamp"])
        n[user] += 1
    return {(u, *best[u], n[u]) for u in best}


# ---------------------------------------------------------------- keyed table

def keyed_records(data_dir: str) -> list[dict]:
    rows = [r for r in distinct(records(data_dir, "keyed_votes")) if r["key"] is not None]
    rows.sort(key=lambda r: (r["offset"], r["partition"]))
    return rows


def table_latest(data_dir: str) -> dict[bytes, dict]:
    newest = {}
    for r in keyed_records(data_dir):
        newest[r["key"]] = r
    return {k: r for k, r in newest.items() if r["value"] is not None}


def regroup_deltas(data_dir: str) -> set:
    old, out = {}, set()
    for r in keyed_records(data_dir):
        prev = old.get(r["key"])
        if prev is not None:
            out.add((r["partition"], r["offset"], 0, text(r["key"]), text(prev), -1))
        if r["value"] is not None:
            out.add((r["partition"], r["offset"], 1, text(r["key"]), text(r["value"]), 1))
        old[r["key"]] = r["value"]
    return out


def table_count_by_value(data_dir: str) -> dict[str, int]:
    values = {text(r["value"]) for r in keyed_records(data_dir) if r["value"] is not None}
    counts = Counter(text(r["value"]) for r in table_latest(data_dir).values())
    return {v: counts.get(v, 0) for v in values}


def stream_count_by_key(data_dir: str) -> dict[bytes, int]:
    return dict(Counter(r["key"] for r in distinct(load(data_dir, "keyed_votes"))
                        if r["key"] is not None and r["value"] is not None))


# ---------------------------------------------------------------- payments

class _Obj(list):
    """A JSON object as its ordered (name, value) pairs."""


class _Num(str):
    """A JSON number as written."""


def _no_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(object_pairs_hook=_Obj, parse_float=_Num, parse_int=_Num,
                            parse_constant=_no_constant)


def decode_txn(value: str | None):
    """(name, amount, timestamp, error) by the payment decoding rules."""
    bad = (None, None, None)
    if value is None:
        return (*bad, "malformed_json")
    s = value.lstrip(" \t\n\r")
    try:
        obj, _ = _DECODER.raw_decode(s)
    except (ValueError, RecursionError):
        return (*bad, "malformed_json")
    if not isinstance(obj, _Obj):
        return (*bad, "malformed_json")
    if any(k not in FIELDS for k, _ in obj):
        return (*bad, "unknown_field")
    fields = dict(obj)

    def as_text(v):
        if v is None:
            return None, True
        if isinstance(v, (_Obj, list)):
            return None, False
        if isinstance(v, bool):
            return ("true" if v else "false"), True
        return str(v), True

    name, ok1 = as_text(fields.get("name"))
    ts, ok2 = as_text(fields.get("timestamp"))
    a = fields.get("amount")
    if a is None or (isinstance(a, str) and not isinstance(a, _Num) and a == ""):
        amount, ok3 = 0.0, True
    elif isinstance(a, _Num):
        amount, ok3 = float(a), True
    elif isinstance(a, str) and not isinstance(a, bool) and DECIMAL_NUMBER.fullmatch(a):
        amount, ok3 = float(a), True
    else:
        amount, ok3 = None, False
    if not (ok1 and ok2 and ok3):
        return (*bad, "bad_type")
    return name, amount, ts, None


def java_double(d: float) -> str:
    """Java's Double.toString for finite values."""
    if d == 0:
        return "-0.0" if math.copysign(1.0, d) < 0 else "0.0"
    sign = "-" if d < 0 else ""
    _, digits, exp = Decimal(repr(abs(d))).as_tuple()
    ds = "".join(map(str, digits))
    stripped = ds.rstrip("0")
    exp += len(ds) - len(stripped)
    ds = stripped.lstrip("0")
    sci = len(ds) - 1 + exp
    if 1e-3 <= abs(d) < 1e7:
        if exp >= 0:
            return f"{sign}{ds}{'0' * exp}.0"
        point = len(ds) + exp
        if point > 0:
            return f"{sign}{ds[:point]}.{ds[point:]}"
        return f"{sign}0.{'0' * -point}{ds}"
    return f"{sign}{ds[0]}.{ds[1:] or '0'}E{sci}"


def is_shortest_double_text(text: str, d: float) -> bool:
    """True when ``text`` is a Java-layout decimal that reads back as ``d`` and has as
    few significant digits as the shortest such decimal (ties in the last digit allowed)."""
    if float(text) != d or math.copysign(1.0, float(text)) != math.copysign(1.0, d):
        return False
    expected = java_double(d)
    if ("E" in text) != ("E" in expected) or ("." not in text):
        return False

    def digits(t: str) -> int:
        mantissa = t.split("E")[0].lstrip("-").replace(".", "")
        return len(mantissa.strip("0")) or 1
    return digits(text) == digits(expected)


def _json_str(s: str | None) -> str:
    if s is None:
        return "null"
    out = []
    for ch in s:
        if ch == '"':
            out.append('\\"')
        elif ch == "\\":
            out.append("\\\\")
        elif ch in "\b\f\n\r\t":
            out.append({"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}[ch])
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04X}")
        else:
            out.append(ch)
    return '"' + "".join(out) + '"'


def txn_json(name, amount, ts) -> str:
    return f'{{"name":{_json_str(name)},"amount":{java_double(amount)},"timestamp":{_json_str(ts)}}}'


def payments(data_dir: str) -> list[tuple[dict, tuple]]:
    return [(r, decode_txn(text(r["value"]))) for r in distinct(load(data_dir, "txn_records"))]


def parse_local_ts(s: str):
    m = LOCAL_DT.fullmatch(s)
    if not m:
        return None
    frac = (m.group(9) or "")[:6].ljust(6, "0")
    try:
        return dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)), int(m.group(4)),
                           int(m.group(5)), int(m.group(7) or 0), int(frac))
    except ValueError:
        return None


# ---------------------------------------------------------------- topics and commits

def current_commits(data_dir: str) -> dict[tuple, tuple]:
    best = {}
    for c in load(data_dir, "offset_commits"):
        k = (c["group_id"], c["topic"], c["partition"])
        v = (c["commit_ts"], c["committed_offset"])
        if k not in best or v > best[k]:
            best[k] = v
    return best


def all_records(data_dir: str) -> list[dict]:
    rows = []
    for t in ("line_records", "vote_records", "keyed_votes", "txn_records"):
        rows.extend(load(data_dir, t))
    return rows


def consumer_lag(data_dir: str) -> set:
    recs = distinct(all_records(data_dir))
    offsets = defaultdict(list)
    for r in recs:
        offsets[(r["topic"], r["partition"])].append(r["offset"])
    out = set()
    for (g, t, p), (ts, off) in current_commits(data_dir).items():
        offs = offsets.get((t, p), [])
        end = max(offs) + 1 if offs else None
        out.add((g, t, p, off, ts, end, sum(1 for o in offs if o >= off)))
    return out


def records_after_commits(data_dir: str) -> set:
    cur = current_commits(data_dir)
    group_topics = {(g, t) for (g, t, _p) in cur}
    out = set()
    for r in distinct(all_records(data_dir)):
        for g, t in group_topics:
            if t != r["topic"]:
                continue
            c = cur.get((g, t, r["partition"]))
            if c is None or r["offset"] >= c[1]:
                out.add((g, t, r["partition"], r["offset"], r["timestamp"]))
    return out


def topic_partition_stats(data_dir: str) -> set:
    rows = all_records(data_dir)
    by = defaultdict(list)
    for r in rows:
        by[(r["topic"], r["partition"])].append(r)
    out = set()
    for (t, p), rs in by.items():
        d = sorted(distinct(rs), key=lambda r: r["offset"])
        late, running = 0, None
        for r in d:
            if running is not None and r["timestamp"] < running:
                late += 1
            running = r["timestamp"] if running is None else max(running, r["timestamp"])
        out.add((t, p, len(d), len(rs) - len(d), d[0]["offset"], d[-1]["offset"],
                 min(r["timestamp"] for r in rs), max(r["timestamp"] for r in rs), late))
    return out


def resend_groups(data_dir: str) -> set:
    groups = defaultdict(set)
    for r in distinct(all_records(data_dir)):
        hdrs = None if r["headers"] is None else tuple((h["key"], h["value"]) for h in r["headers"])
        groups[(r["topic"], r["partition"], r["key"], r["value"], hdrs, r["timestamp"])].add(r["offset"])
    return {(k[0], k[1], min(v), len(v) - 1) for k, v in groups.items()}


def late_records(data_dir: str) -> set:
    by = defaultdict(list)
    for r in distinct(all_records(data_dir)):
        by[(r["topic"], r["partition"])].append(r)
    out = set()
    for (t, p), rs in by.items():
        running = None
        for r in sorted(rs, key=lambda r: r["offset"]):
            if running is not None and r["timestamp"] < running:
                out.add((t, p, r["offset"], r["timestamp"], running,
                         (running - r["timestamp"]) / dt.timedelta(seconds=1)))
            running = r["timestamp"] if running is None else max(running, r["timestamp"])
    return out


def commit_regressions(data_dir: str) -> set:
    commits = {tuple(sorted(c.items())) for c in load(data_dir, "offset_commits")}
    by = defaultdict(list)
    for c in map(dict, commits):
        by[(c["group_id"], c["topic"], c["partition"])].append(c)
    offsets = defaultdict(set)
    for r in distinct(all_records(data_dir)):
        offsets[(r["topic"], r["partition"])].add(r["offset"])
    out = set()
    for (g, t, p), cs in by.items():
        cs.sort(key=lambda c: (c["commit_ts"], c["committed_offset"]))
        for prev, cur in zip(cs, cs[1:]):
            if cur["committed_offset"] < prev["committed_offset"]:
                reread = sum(1 for o in offsets[(t, p)] if cur["committed_offset"] <= o < prev["committed_offset"])
                out.add((g, t, p, cur["commit_ts"], cur["committed_offset"], prev["committed_offset"], reread))
    return out


def word_count_by_feed(data_dir: str) -> dict:
    counts: Counter = Counter()
    for r in distinct(load(data_dir, "line_records")):
        if r["value"] is not None:
            for w in java_split(text(r["value"]).lower(), " "):
                counts[(text(r["key"]), w)] += 1
    return dict(counts)


def voter_activity(data_dir: str) -> dict:
    votes = Counter(user for _s, user, _c, _r in valid_votes(data_dir))
    total = sum(votes.values())
    return {u: (n, n / total) for u, n in votes.items()}
