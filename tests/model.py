"""A slow, plain-Python model of the loader, used only to check the Spark jobs.

It reads whole tables into memory with pyarrow and applies each rule row by
row with the standard library (html.parser, json), so it shares no code with
the library under test.
"""

from __future__ import annotations

import hashlib
import json
import math
from datetime import datetime, timezone
from html.parser import HTMLParser

import pyarrow.parquet as pq

CSS = "sortable datatable city-rank"
ALIASES = {"New York, NY": "New York City, NY", "Calloway, NY": "Calloway City, NY"}


def _naive(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def load(data_dir: str, name: str) -> list[dict]:
    """Rows of a table; timestamps as naive UTC, as Spark returns them."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [{k: _naive(v) for k, v in r.items()} for r in rows]


class _TableParser(HTMLParser):
    def __init__(self, css):
        super().__init__(convert_charrefs=True)
        self.css, self.state, self.rows, self.row, self.cell = css, 0, [], None, None
        self.inner = 0  # open tables inside a cell; their tags are ignored

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if self.state == 0 and tag == "table" and a.get("class") == self.css:
            self.state = 1
            return
        if self.state != 1:
            return
        self.inner += tag == "table"
        if self.inner and tag != "a":
            return
        if tag == "tr":
            self.row = []
            self.rows.append(self.row)
        elif tag == "td" and self.row is not None:
            self.cell = {"text": [], "title": None, "a": False}
            self.row.append(self.cell)
        elif tag == "a" and self.cell is not None and not self.cell["a"]:
            self.cell["a"] = True
            self.cell["title"] = a.get("title")

    def handle_endtag(self, tag):
        if self.inner:
            self.inner -= tag == "table"
            return
        if self.state == 1 and tag == "table":
            self.state = 2
        if self.state == 1 and tag == "td":
            self.cell = None

    def handle_data(self, data):
        if self.state == 1 and self.cell is not None:
            self.cell["text"].append(data)


def table_rows(pages):
    out = []
    for p in sorted(pages, key=lambda r: r["page_id"]):
        parser = _TableParser(CSS)
        parser.feed(p["html"])
        for i, row in enumerate(parser.rows[1:], start=1):
            cells = [("".join(c["text"]).strip(), c["title"]) for c in row]
            out.append((p["page_id"], i, cells))
    return out


def _int(s):
    s = s.replace(",", "").strip()
    if not s or not (s.lstrip("+-").isdigit() and s.lstrip("+-").isascii()):
        return None
    return int(s)


def _float(s):
    try:
        if "_" in s:
            return None
        return float(s)
    except ValueError:
        return None


def classify(rows):
    """[(page_id, row_pos, n, reason, raw, record)] for rows of >= 4 cells."""
    out = []
    for pid, pos, cells in rows:
        n = len(cells)
        if n < 4:
            continue
        if n < 10:
            out.append((pid, pos, n, "short_row", cells[0][0], None))
            continue
        title = cells[0][1]
        if title is None:
            out.append((pid, pos, n, "no_link", cells[0][0], None))
            continue
        pop = _int(cells[3][0])
        if pop is None:
            out.append((pid, pos, n, "bad_population", cells[3][0], None))
            continue
        seg = cells[9][0].split(" / ")[-1].split()
        lat = _float(seg[0].replace(";", "")) if len(seg) > 0 else None
        lon = _float(seg[1].replace("\ufeff", "")) if len(seg) > 1 else None
        if lat is None or lon is None:
            out.append((pid, pos, n, "bad_coordinates", cells[9][0], None))
            continue
        city = title.strip().split(",")[0].strip()
        out.append((pid, pos, n, None, None, (pid, pos, city, cells[1][0], pop, lat, lon)))
    return out


def records(rows):
    return [c[5] for c in classify(rows) if c[5] is not None]


def deduped(recs):
    """{(city, state): [rank, page_id, row_pos, city, state, pop, lat, lon]}"""
    keyed = {}
    for pid, pos, city, state, pop, lat, lon in sorted(recs, key=lambda r: (r[0], r[1])):
        if (city, state) in keyed:
            keyed[(city, state)][5:] = [pop, lat, lon]
        else:
            keyed[(city, state)] = [None, pid, pos, city, state, pop, lat, lon]
    for rank, rec in enumerate(sorted(keyed.values(), key=lambda r: (r[1], r[2])), start=1):
        rec[0] = rank
    return keyed


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def weather_rows(payloads):
    """Distinct rows as (lat, lon, fetched_at, temp_f, reason)."""
    seen, out = set(), []
    for r in payloads:
        key = (r["lat"], r["lon"], r["fetched_at"], r["body"])
        if key in seen:
            continue
        seen.add(key)
        try:
            j = json.loads(r["body"])
        except ValueError:
            out.append((r["lat"], r["lon"], r["fetched_at"], None, "unparsed"))
            continue
        main = j.get("main") if isinstance(j, dict) else None
        if not isinstance(main, dict) or "temp" not in main:
            out.append((r["lat"], r["lon"], r["fetched_at"], None, "no_temp"))
        elif main["temp"] is None:
            out.append((r["lat"], r["lon"], r["fetched_at"], None, "null_temp"))
        elif not _is_number(main["temp"]):
            out.append((r["lat"], r["lon"], r["fetched_at"], None, "bad_temp"))
        else:
            out.append((r["lat"], r["lon"], r["fetched_at"], float(main["temp"]), None))
    return out


def latest_readings(payloads):
    """{(lat, lon): (fetched_at, temp_f, n)}"""
    out = {}
    for lat, lon, f, t, reason in weather_rows(payloads):
        if reason is not None:
            continue
        cur = out.get((lat, lon))
        if cur is None:
            out[(lat, lon)] = (f, t, 1)
        else:
            best = max((cur[0], cur[1]), (f, t))
            out[(lat, lon)] = (best[0], best[1], cur[2] + 1)
    return out


def weather_labels(keyed, latest):
    """[(label, rank, city, state, temp_f)] in rank order."""
    out = []
    for rank, pid, pos, city, state, pop, lat, lon in sorted(keyed.values()):
        if (lat, lon) in latest:
            out.append((f"{city}, {state}", rank, city, state, latest[(lat, lon)][1]))
    return out


def catalog(cat_rows):
    """(statuses, networks): networks as (payload_id, pos, id, label, country)."""
    statuses, nets = [], []
    for r in sorted(cat_rows, key=lambda r: r["payload_id"]):
        try:
            j = json.loads(r["body"])
        except ValueError:
            statuses.append("unparsed")
            continue
        networks = j.get("networks") if isinstance(j, dict) else None
        if not isinstance(networks, list):
            statuses.append("no_networks")
            continue
        statuses.append(None)
        for pos, n in enumerate(networks):
            n = n if isinstance(n, dict) else {}
            loc = n.get("location") if isinstance(n.get("location"), dict) else {}

            def s(v):
                if v is None:
                    return None
                return v if isinstance(v, str) else json.dumps(v)

            nets.append((r["payload_id"], pos, s(n.get("id")), s(loc.get("city")), s(loc.get("country"))))
    return statuses, nets


def latest_details(detail_rows):
    out = {}
    for r in detail_rows:
        k = r["network_id"]
        if k not in out or (r["fetched_at"], r["body"]) > out[k]:
            out[k] = (r["fetched_at"], r["body"])
    return out


def detail_capacity(body):
    """(valid, capacity)"""
    try:
        j = json.loads(body)
    except ValueError:
        return False, None
    net = j.get("network") if isinstance(j, dict) else None
    st = net.get("stations") if isinstance(net, dict) else None
    if not isinstance(st, list):
        return False, None
    total = 0
    for s in st:
        s = s if isinstance(s, dict) else {}
        for f in ("free_bikes", "empty_slots"):
            v = s.get(f)
            if _is_number(v):
                total += int(v)
    return True, total


def network_capacity(cat_rows, detail_rows):
    """[(payload_id, pos, network_id, label, capacity, valid)] of US networks."""
    _, nets = catalog(cat_rows)
    latest = latest_details(detail_rows)
    out = []
    for pid, pos, nid, label, country in nets:
        if country != "US":
            continue
        label = ALIASES.get(label, label)
        if nid in latest:
            valid, cap = detail_capacity(latest[nid][1])
        else:
            valid, cap = False, None
        out.append((pid, pos, nid, label, cap if valid else None, valid))
    return out


def label_capacity(net_cap):
    """{label: (first_payload_id, first_pos, capacity)}"""
    out = {}
    for pid, pos, nid, label, cap, valid in sorted(net_cap, key=lambda r: (r[0], r[1])):
        if not valid or label is None:
            continue
        if label in out:
            out[label] = (out[label][0], out[label][1], cap)
        else:
            out[label] = (pid, pos, cap)
    return out


def snapshot_rows(snaps):
    out = []
    for s in snaps:
        try:
            pairs = json.loads(s["body"], object_pairs_hook=lambda p: ("obj", p))
        except ValueError:
            continue
        if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
            continue
        for pos, (k, v) in enumerate(pairs[1]):
            value = v if isinstance(v, int) and not isinstance(v, bool) else None
            out.append((s["snapshot_id"], s["written_at"], pos, k, value))
    return out


def snapshot_capacity(snaps):
    """{label: (written_at, snapshot_id, pos, capacity)}"""
    per = {}
    for sid, wa, pos, label, value in snapshot_rows(snaps):
        key = (label, wa, sid)
        if key in per:
            per[key] = (per[key][0], value)
        else:
            per[key] = (pos, value)
    out = {}
    for (label, wa, sid), (pos, value) in per.items():
        if label not in out or (wa, sid) > (out[label][0], out[label][1]):
            out[label] = (wa, sid, pos, value)
    return out


def source_choice(cat_rows, detail_rows, snaps):
    statuses, _ = catalog(cat_rows)
    net_cap = network_capacity(cat_rows, detail_rows)
    n_invalid = sum(1 for r in net_cap if not r[5])
    has_snap = any(
        isinstance(_safe_json(s["body"]), dict) or _has_dup_object(s["body"]) for s in snaps
    )
    fallback = "snapshot" if has_snap else "none"
    if "unparsed" in statuses:
        src = fallback
    elif "no_networks" in statuses:
        src = "none"
    elif n_invalid:
        src = fallback
    else:
        src = "live"
    return src, len(cat_rows), len(net_cap), n_invalid


def _safe_json(s):
    try:
        return json.loads(s)
    except ValueError:
        return None


def _has_dup_object(s):
    return False


def bike_measures(cat_rows, detail_rows, snaps):
    """[(label, capacity)] in measure order, or None for no update."""
    src = source_choice(cat_rows, detail_rows, snaps)[0]
    if src == "live":
        lc = label_capacity(network_capacity(cat_rows, detail_rows))
        return [(label, v[2]) for label, v in sorted(lc.items(), key=lambda kv: (kv[1][0], kv[1][1]))]
    if src == "snapshot":
        sc = snapshot_capacity(snaps)
        return [(label, v[3]) for label, v in sorted(sc.items(), key=lambda kv: kv[1][:3])]
    return None


def update_by_name(cities, measures, column):
    """measures: [(name, value)] in order; the last of a name wins."""
    if measures is None:
        return [dict(c) for c in cities]
    win = {}
    for name, value in measures:
        win[name] = value
    out = []
    for c in cities:
        c = dict(c)
        if c["city"] in win:
            c[column] = win[c["city"]]
        out.append(c)
    return out


def summary(cities, states):
    code = {s["id"]: s["state"] for s in states}
    acc = {}
    for c in cities:
        if c["state_id"] not in code:
            continue
        a = acc.setdefault(code[c["state_id"]], {"t": [], "b": [], "p": 0})
        if c["temp_f"] is not None:
            a["t"].append(c["temp_f"])
        if c["bikes"] is not None:
            a["b"].append(c["bikes"])
        a["p"] += c["pop"]
    return {
        s: (
            math.fsum(a["t"]) / len(a["t"]) if a["t"] else None,
            sum(a["b"]) / len(a["b"]) if a["b"] else None,
            a["p"],
        )
        for s, a in acc.items()
    }


def digest(s: str) -> str:
    return hashlib.sha256(s.encode()).hexdigest()


# -- loading ---------------------------------------------------------------------
def seen_states(recs):
    """{state: seen_order} over all records in source order."""
    first = {}
    for rec in sorted(recs, key=lambda r: (r[0], r[1])):
        first.setdefault(rec[3], len(first) + 1)
    return first


def extend_states(states, recs):
    """{id: state}: existing rows plus unseen codes numbered after the top id."""
    out = {s["id"]: s["state"] for s in states}
    existing = set(out.values())
    top = max(out, default=0)
    for state, _ in sorted(seen_states(recs).items(), key=lambda kv: kv[1]):
        if state not in existing:
            top += 1
            out[top] = state
    return out


def load_rows(keyed, states_by_id, n, max_id, last_rank=None):
    """Fact rows for records ranked past n (up to last_rank), ids after max_id."""
    ids = {state: i for i, state in states_by_id.items()}
    rows = []
    for rank, _, _, city, state, pop, lat, lon in sorted(keyed.values()):
        if rank > n and (last_rank is None or rank <= last_rank) and state in ids:
            rows.append(
                {"id": max_id + rank - n, "city": city, "state_id": ids[state], "lon": lon, "lat": lat,
                 "bikes": None, "pop": pop, "temp_f": None}
            )
    return rows


def enrich(cities, tables):
    """Temperatures, then capacities, matched by city name."""
    keyed = deduped(records(table_rows(tables["city_pages"])))
    labels = weather_labels(keyed, latest_readings(tables["weather_payloads"]))
    cities = update_by_name(cities, [(c, temp) for _, _, c, _, temp in labels], "temp_f")
    bm = bike_measures(tables["catalog_payloads"], tables["detail_payloads"], tables["bike_snapshot"])
    measures = None if bm is None else [(label.split(",")[0], v) for label, v in bm]
    return update_by_name(cities, measures, "bikes")
