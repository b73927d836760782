"""The log and station rules in plain Python, to compare the reports with."""

import datetime as dt
import ipaddress
import re
from collections import defaultdict

import pyarrow.parquet as pq

S = r"[^ \t\n\v\f\r]"
LOG = re.compile(rf'({S}+) {S}+ ({S}+) \[([^\]]*)\] "({S}+) ({S}+)(?: ({S}+))?" ([0-9]{{3}}) ({S}+) '
                 r'"([^"]*)" "([^"]*)"(?: [^\n\r]*)?')
TIME = re.compile(r"([0-9]{2})/(...)/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})")
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
HOST = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)")
EPOCH = dt.datetime(1970, 1, 1)


def lines(folder, table):
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=["file", "line_offset", "value"]).to_pylist()
    return {(r["file"], r["line_offset"]): r["value"] for r in rows}


def ip_number(text):
    parts = text.split(".")
    if len(parts) != 4 or not all(re.fullmatch("[0-9]+", p) and int(p) < 256 for p in parts):
        return None
    return sum(int(p) << 8 * (3 - i) for i, p in enumerate(parts))


def is_client(text):
    if ":" not in text:
        return ip_number(text) is not None
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def instant(text):
    """Hour key and seconds since 1970, or None for a time that does not exist."""
    found = TIME.fullmatch(text)
    if not found or found[2] not in MONTHS:
        return None
    day, _, year, hour, minute, second, sign, oh, om = found.groups()
    try:
        clock = dt.datetime(int(year), MONTHS.index(found[2]) + 1, int(day), int(hour), int(minute), int(second))
    except ValueError:
        return None
    offset = (int(oh) * 60 + int(om)) * 60 * (-1 if sign == "-" else 1)
    return clock.strftime("%Y%m%d%H"), int((clock - EPOCH).total_seconds()) - offset


def requests(folder):
    """Valid requests as dictionaries, in order of file and offset."""
    out = []
    for (file, offset), value in sorted(lines(folder, "access_lines").items(),
                                        key=lambda line: (line[0][0].encode(), line[0][1])):
        found = LOG.fullmatch(value)
        if not found:
            continue
        addr, _, time, _, request, _, status, size, referer, _ = found.groups()
        host, known = HOST.match(referer), instant(time)
        out.append({
            "key": (file.encode(), offset), "file": file, "addr": addr, "ip": ip_number(addr),
            "url": request if request.find("?") < 1 else request[:request.find("?")], "status": int(status),
            "bytes": int(size) if re.fullmatch("[+-]?[0-9]+", size) else None,
            "domain": host[1].lower() if host else "-",
            "hour": known and known[0], "ts": known and known[1]})
    return out


def visits(folder):
    """Lists of requests, each list one visit; a client's visits one after another."""
    clients = defaultdict(list)
    for r in requests(folder):
        if r["hour"] and is_client(r["addr"]):
            clients[r["addr"]].append(r)
    out = []
    for own in clients.values():
        own.sort(key=lambda r: (r["ts"], r["key"]))
        last = None
        for r in own:
            if last is None or r["ts"] - last > 1800:
                out.append([])
            out[-1].append(r)
            last = r["ts"]
    return out


def records(folder, table, names):
    """Tab-separated records by name; times as datetimes, unusable or missing fields None."""
    out = []
    for key, value in lines(folder, table).items():
        if value == "":
            continue
        parts = value.split("\t")
        row = {n: parts[i] if i < len(parts) and parts[i] != "" else None for i, n in enumerate(names)}
        try:
            row["ts"] = dt.datetime.strptime(row["ts"] or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            row["ts"] = None
        out.append({"file": key[0], "line_offset": key[1], **row})
    return out
