"""Jobs without SQL checked against plain-Python decoders of the same rows."""

from __future__ import annotations

import json
import re
from collections import Counter

import pyarrow.parquet as pq

from netlens.plans.registry import JOBS


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


# ---- frames -------------------------------------------------------------------------------

def _u(b, off, n):
    if off < 0 or off + n > len(b):
        return None
    return int.from_bytes(b[off:off + n], "big")


def _ip(b, off):
    return ".".join(str(x) for x in b[off:off + 4]) if off + 4 <= len(b) else None


def _decode(b):
    """The frame's packet row per the IPv4/UDP/TCP/VXLAN/802.1Q layouts, or None when not kept."""
    if _u(b, 12, 2) != 0x0800 or len(b) < 15 or b[14] >> 4 != 4:
        return None
    ihl = (b[14] & 15) * 4
    proto = _u(b, 23, 1)
    l4 = 14 + ihl
    if proto not in (1, 6, 17) or l4 > len(b):
        return None
    if proto == 6:
        off = _u(b, l4 + 12, 1)
        if off is None:
            return None
        hlen = (off >> 4) * 4
    else:
        hlen = 8
    iplen = _u(b, 16, 2)
    if l4 + hlen > len(b) or min(14 + iplen, len(b)) - (l4 + hlen) < 7:
        return None

    def ports(p, at):
        if p == 1:
            return -1, -1, 0
        if p in (6, 17):
            return _u(b, at, 2), _u(b, at + 2, 2), (_u(b, at + 14, 2) if p == 6 else 0)
        return None, None, (0 if p is not None else None)

    if proto == 17 and _u(b, l4 + 2, 2) == 4789 and l4 + 16 <= len(b):
        vx = l4 + 8
        inner = vx + 8
        vni = _u(b, vx + 4, 3)
        et = _u(b, inner + 12, 2)
        vlan = (_u(b, inner + 14, 2) & 0x0FFF) if et == 0x8100 and _u(b, inner + 14, 2) is not None else None
        ipt = _u(b, inner + 16, 2) if et == 0x8100 else et
        iip = inner + 18 if et == 0x8100 else inner + 14
        first = _u(b, iip, 1)
        v4 = ipt == 0x0800 and first is not None and first >> 4 == 4
        if not v4:
            return None
        iproto = _u(b, iip + 9, 1)
        sp, dp, win = ports(iproto, iip + (first & 15) * 4)
        row = ("vxlan", _ip(b, 26), _ip(b, 30), _u(b, l4, 2), _u(b, l4 + 2, 2), _ip(b, iip + 12), _ip(b, iip + 16),
               sp, dp, vni, vlan, iproto, win, iplen)
        if None in (row[5], row[6], row[11]) or iproto in (6, 17) and None in (sp, dp, win):
            return None
        return row
    sp, dp, win = ports(proto, l4)
    return ("ip", _ip(b, 26), _ip(b, 30), sp, dp, None, None, None, None, None, None, proto, win, iplen)


def test_frames_to_packets_matches_python_decoder(spark, root):
    want = Counter()
    for r in _table(root, "captured_frames"):
        d = _decode(bytes(r["frame"]))
        if d is not None:
            want[(r["collectiontime"], r["measurementboxname"]) + d] += 1
    cols = ["collectiontime", "measurementboxname", "kind", "src_host", "dest_host", "src_host_port",
            "dest_host_port", "src_vm_ip", "dest_vm_ip", "src_vm_port", "dest_vm_port", "vni", "vlan", "protocol",
            "tcp_window_size", "databytes"]
    got = Counter(tuple(r) for r in JOBS["frames_to_packets"](spark, root).select(*cols).collect())
    assert got == want


# ---- metric messages ----------------------------------------------------------------------

RFC = re.compile(r"^(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([Zz]|[+-]\d{2}:\d{2})$")


def _ns(text):
    import datetime as dt

    m = RFC.match(text) if isinstance(text, str) else None
    if not m:
        return None
    zone = "+00:00" if m.group(4) in ("Z", "z") else m.group(4)
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{zone}")
    except ValueError:
        return None
    return int(t.timestamp()) * 1_000_000_000 + int((m.group(3) or "").ljust(9, "0"))


def _registry(root):
    lines = sorted((r["line_no"], r["line"].strip()) for r in _table(root, "config_files")
                   if r["file"] == "metric_registry.csv" and r["line"].strip())
    rows = []
    for no, line in lines[1:]:
        m = re.match(r"^(.*),\s*([^,]*?)\s*,\s*([^,]*?)\s*$", line)
        if m:
            rows.append((no, m.group(1).strip(), m.group(2).lower(), m.group(3).lower()))
    return rows


def _type_of(ns, reg):
    exact = [r for r in reg if r[2] == "exact" and r[1] == ns]
    if exact:
        return min(exact)[3]
    for r in sorted(reg):
        if r[2] == "regex" and re.fullmatch(r[1], ns):
            return r[3]
    return None


def _messages(root, topic):
    seen = {}
    for r in _table(root, "telemetry_messages"):
        if r["topic"] == topic:
            seen[r["msg_id"]] = r
    return seen.values()


def test_metric_point_ingest_matches_python(spark, root):
    reg = _registry(root)
    want = Counter()
    for m in _messages(root, "snap"):
        try:
            arr = json.loads(m["value"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for pos, p in enumerate(arr):
            if not isinstance(p, dict) or any(p.get(k) is None for k in ("namespace", "data", "unit", "tags",
                                                                         "timestamp")):
                continue
            if not isinstance(p["tags"], dict) or _ns(p["timestamp"]) is None:
                continue
            t = _type_of(p["namespace"], reg)
            if t is None:
                continue
            d = p["data"]
            text = json.dumps(d) if not isinstance(d, str) else d
            vl = vd = vs = None
            if t == "long":
                s = text.strip()
                if not re.fullmatch(r"[+-]?[0-9]+", s) or isinstance(d, bool):
                    continue
                vl = int(s)
                if not -2**63 <= vl < 2**63:
                    continue
            elif t == "double":
                try:
                    vd = float(text.strip())
                except ValueError:
                    continue
                if isinstance(d, bool):
                    continue
            else:
                vs = text
            tags = {str(k): (v if isinstance(v, str) else json.dumps(v)) for k, v in p["tags"].items()}
            if p["unit"] != "":
                tags["unit"] = p["unit"]
            want[(m["msg_id"], pos, p["namespace"], tuple(sorted(tags.items())), _ns(p["timestamp"]), t, vl, vd,
                  vs)] += 1
    got = Counter()
    for r in JOBS["metric_point_ingest"](spark, root).collect():
        got[(r.msg_id, r.position, r.namespace, tuple(sorted(r.tags.items())), r.time_ns, r.value_type, r.value_long,
             r.value_double, r.value_string)] += 1
    assert got == want


# ---- sampled flows ------------------------------------------------------------------------

def test_sampled_flow_ingest_matches_python(spark, root):
    tags = {}
    for r in sorted(_table(root, "config_files"), key=lambda r: r["line_no"]):
        if r["file"] == "tenant_tags.csv" and r["line"].strip():
            parts = [p.strip() for p in r["line"].strip().split(",")]
            if re.fullmatch(r"[+-]?\d+", parts[0]) and len(parts) > 2:
                tags[int(parts[0])] = parts[2]
    want = Counter()
    for m in _messages(root, "sflow"):
        try:
            j = json.loads(m["value"])
        except ValueError:
            continue
        if not isinstance(j, dict):
            continue
        for name, proto in (("UDPFlowDetail", 17), ("TCPFlowDetail", 6), ("ICMPFlowDetail", 1)):
            if j.get(name) is not None:
                elems = j[name]
                break
        else:
            continue
        for pos, e in enumerate(elems):
            key = (e.get("FlowKey") or "").split(",") if e.get("FlowKey") is not None else []

            def num(x, kind):
                try:
                    return kind(x.strip())
                except (AttributeError, ValueError):
                    return None
            vlan = num(key[0], int) if len(key) > 0 else None
            fs = num(e.get("FrameSize"), float)
            want[(m["msg_id"], pos, e.get("AgentID"), proto, vlan, key[1] if len(key) > 1 else None,
                  key[2] if len(key) > 2 else None, num(key[4], int) if len(key) > 4 else None,
                  num(e.get("Bytes"), float), fs if fs is not None else 0.0,
                  tags.get(vlan, "OpenFlow"))] += 1
    got = Counter((r.msg_id, r.position, r.agent, r.protocol, r.vlan, r.src_ip, r.dest_ip, r.port, r.bytes,
                   r.frame_size, r.tenantname) for r in JOBS["sampled_flow_ingest"](spark, root).collect())
    assert got == want


# ---- capture files ------------------------------------------------------------------------

DATA_KINDS = ["bigint", "string", "string", "int", "string", "string", "int", "int", "string", "string", "int",
              "int", "int", "int", "int", "int", "int"]
CONTROL_KINDS = ["bigint", "string", "string", "string", "int", "string", "string", "int", "int", "int", "int", "int"]


def _fits(text, kind):
    if text == "":
        return False
    if kind == "string":
        return True
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return False
    v = int(text)
    return -2**63 <= v < 2**63 if kind == "bigint" else -2**31 <= v < 2**31


def test_capture_file_ingest_matches_python(spark, root):
    lines = {(r["capture_file"], r["line_no"]): r["line"] for r in _table(root, "capture_lines")}
    want = set()
    for (f, no), line in lines.items():
        kinds = DATA_KINDS if f.startswith("data-plane/") else CONTROL_KINDS if f.startswith("control-plane/") else None
        if kinds is None:
            continue
        parts = [p.strip(" ") for p in re.sub("\r$", "", line).split(",")]
        if line.strip() == "" or len(parts) != len(kinds) or not all(_fits(p, k) for p, k in zip(parts, kinds)):
            continue
        want.add((f, no, parts[0], parts[-1]))
    got = {(r.capture_file, r.line_no, str(r.collectiontime), str(r.databytes))
           for r in JOBS["capture_file_ingest"](spark, root).collect()}
    assert got == want


# ---- inventory ----------------------------------------------------------------------------

def test_instance_state_changes_match_python(spark, root):
    rows = _table(root, "instances")
    polls = sorted({r["poll_ts"] for r in rows})
    state = {}
    for r in rows:
        state.setdefault((r["uuid"], r["poll_ts"]), set()).add(r["state"])
    uuids = {u for u, _ in state}
    want = set()
    for u in uuids:
        prev = None
        for i, t in enumerate(polls):
            cur = min(state[(u, t)]) if (u, t) in state else None
            present = (u, t) in state
            was = i > 0 and (u, polls[i - 1]) in state
            if present and (not was or cur != prev):
                want.add((u, t, prev if was else None, cur))
            if not present and was:
                want.add((u, t, prev, None))
            prev = cur
    got = {(r.uuid, r.poll_ts.replace(tzinfo=None), r.from_state, r.to_state)
           for r in JOBS["instance_state_changes"](spark, root).collect()}
    want = {(u, t.replace(tzinfo=None) if hasattr(t, "tzinfo") else t, a, b) for u, t, a, b in want}
    import datetime as dt

    want = {(u, t.astimezone(dt.timezone.utc).replace(tzinfo=None) if getattr(t, "tzinfo", None) else t, a, b)
            for u, t, a, b in want}
    assert got == want


def test_switch_link_components_match_union_find(spark, root):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m in _messages(root, "sdn-links"):
        try:
            j = json.loads(m["value"])
        except ValueError:
            continue
        for e in (j.get("edgeProperties") or []) if isinstance(j, dict) else []:
            h = ((e.get("edge") or {}).get("headNodeConnector") or {}).get("node", {}).get("id")
            t = ((e.get("edge") or {}).get("tailNodeConnector") or {}).get("node", {}).get("id")
            if h is None or t is None:
                continue
            a, b = find(h), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    want = {(n, min(g), len(g)) for g in groups.values() for n in g}
    got = {(r.node, r.component, r.size) for r in JOBS["switch_link_components"](spark, root).collect()}
    assert got == want


def test_guest_reports_match_python(spark, root):
    want = Counter()
    for r in _table(root, "device_polls"):
        if r["kind"] != "guest":
            continue
        out = r["output"] or ""

        def label(name):
            m = re.search(r"(?m)^" + re.escape(name) + r":[ \t]*([^\r\n]*)", out)
            v = m.group(1).strip() if m else ""
            return v or None
        ips = (label("Internal IP") or "").split()
        ext = label("External IP")
        loads = (label("Load Average") or "").split()
        html = bool(ext) and ext.startswith("<!DOCTYPE")

        def num(xs, i, kind):
            try:
                return kind(xs[i])
            except (IndexError, ValueError):
                return None
        mem = (label("Mem") or "").split()
        disk = (label("Disk") or "").split()
        pct = re.match(r"^([0-9]+)%", disk[1]) if len(disk) > 1 else None
        want[(r["box"], label("Hostname"), ips[0] if ips else None, ips[1] if len(ips) > 1 else None, ext,
              *(0.0 if html else num(loads, i, float) for i in range(3)), num(mem, 0, int), num(mem, 1, int),
              disk[0] if disk else None, int(pct.group(1)) if pct else None)] += 1
    got = Counter((r.vm, r.hostname, r.control_ip, r.data_ip, r.external_ip, r.load1, r.load5, r.load15,
                   r.mem_total_mb, r.mem_used_mb, r.disk_device, r.disk_used_percent)
                  for r in JOBS["guest_report_normalize"](spark, root).collect())
    assert got == want


def test_vm_metric_pivot_matches_python(spark, root):
    want = {}
    for m in _messages(root, "vm-metrics"):
        try:
            arr = json.loads(m["value"])
        except ValueError:
            continue
        if not isinstance(arr, list) or not arr or not isinstance(arr[0], dict):
            continue
        first = {}
        for p in arr:
            if isinstance(p, dict) and p.get("namespace") is not None and p["namespace"] not in first:
                first[p["namespace"]] = p.get("data")
        nics = sorted({(int(mm.group(2)), mm.group(1)) for ns in first
                       for mm in [re.match(r"^/intel/procfs/iface/([^/]*?([0-9]+))/", ns)] if mm})
        ctrl = nics[0][1] if nics else None
        data = nics[1][1] if len(nics) > 1 else None

        def val(ns):
            v = first.get(ns)
            if v is None:
                return None
            t = (v if isinstance(v, str) else json.dumps(v)).strip()
            return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None
        vmid = (arr[0].get("tags") or {}).get("BoxID")
        want[m["msg_id"]] = (vmid, val(f"/intel/procfs/iface/{ctrl}/bytes_sent") if ctrl else None,
                             val(f"/intel/procfs/iface/{data}/bytes_recv") if data else None,
                             val("/intel/procfs/meminfo/mem_total"))
    got = {r.msg_id: (r.vmid, r.control_bytes_sent, r.data_bytes_recv, r.mem_total)
           for r in JOBS["vm_metric_pivot"](spark, root).collect()}
    assert got == want


def test_agent_point_routing_matches_python(spark, root):
    want = Counter()
    for m in _messages(root, "agent"):
        v = m["value"]
        if "/" not in v:
            continue
        db, payload = v.split("/", 1)
        try:
            arr = json.loads(payload)
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for pos, p in enumerate(arr):
            if not isinstance(p, dict) or p.get("measurement") is None or _ns(p.get("time")) is None:
                continue
            want[(m["msg_id"], pos, db, p["measurement"], tuple(sorted((p.get("fields") or {}).keys())))] += 1
    got = Counter((r.msg_id, r.position, r.database, r.measurement, tuple(sorted((r.fields or {}).keys())))
                  for r in JOBS["agent_point_routing"](spark, root).collect())
    assert got == want


# ---- approximate aggregates ---------------------------------------------------------------

def test_approx_distinct_peers_within_five_percent(spark, root):
    import math

    exact = {}
    for r in _table(root, "data_packets"):
        hour = r["collectiontime"] - r["collectiontime"] % 3_600_000_000
        exact.setdefault((hour, r["src_vm_ip"]), set()).add(r["dest_vm_ip"])
    got = {(int(r.hour.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1_000_000), r.src_vm_ip):
           r.peers for r in JOBS["approx_distinct_peers"](spark, root).collect()}
    assert set(got) == set(exact)
    for k, peers in exact.items():
        assert abs(got[k] - len(peers)) <= max(1, math.floor(0.05 * len(peers) + 0.5))


def test_approx_latency_quantiles_within_rank_error(spark, root):
    import datetime as dt
    import math

    groups = {}
    for r in _table(root, "latency_probes"):
        try:
            t = dt.datetime.strptime(r["probe_time"], "%Y/%m/%d %H:%M:%S")
        except (TypeError, ValueError):
            continue
        if r["latency"] is None:
            continue
        groups.setdefault((t.replace(minute=0, second=0), r["source"], r["destination"]), []).append(r["latency"])
    got = {(r.hour, r.source, r.destination): r for r in JOBS["approx_latency_quantiles"](spark, root).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        row = got[k]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_approx_top_talkers_exact_sums(spark, root):
    sums = {}
    for r in _table(root, "data_packets"):
        hour = r["collectiontime"] - r["collectiontime"] % 3_600_000_000
        sums[(hour, r["src_vm_ip"])] = sums.get((hour, r["src_vm_ip"]), 0) + r["databytes"]
    by_hour = {}
    for (h, ip), b in sums.items():
        by_hour.setdefault(h, []).append((-b, ip))
    want = {(h, i + 1, ip, -nb) for h, xs in by_hour.items() for i, (nb, ip) in enumerate(sorted(xs)[:20])}
    import datetime as dt

    got = {(int(r.hour.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000), r.rank, r.src_vm_ip, r.bytes)
           for r in JOBS["approx_top_talkers"](spark, root).collect()}
    assert got == want


def test_host_metric_pivot_matches_python(spark, root):
    boxes = {b["boxname"]: b for b in _table(root, "boxes")}
    want = {}
    for m in _messages(root, "box-metrics"):
        try:
            arr = json.loads(m["value"])
        except ValueError:
            continue
        if not isinstance(arr, list) or not arr or not isinstance(arr[0], dict):
            continue
        box = (arr[0].get("tags") or {}).get("BoxID")
        if box not in boxes:
            continue
        first = {}
        for p in arr:
            if isinstance(p, dict) and p.get("namespace") is not None and p["namespace"] not in first:
                first[p["namespace"]] = p.get("data")

        def val(ns, kind):
            v = first.get(ns)
            if v is None:
                return None
            t = (v if isinstance(v, str) else json.dumps(v)).strip()
            if kind is int:
                return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None
            try:
                return float(t)
            except ValueError:
                return None
        nic = boxes[box]["nic_data"]
        used, free = val("/intel/procfs/filesystem/rootfs/space_used", int), val("/intel/procfs/filesystem/rootfs/space_free", int)
        want[m["msg_id"]] = (box, val("/intel/psutil/load/load15", float), val("/intel/linux/iostat/avg-cpu/%idle", float),
                             None if used is None or free is None else used + free,
                             val(f"/intel/procfs/iface/{nic}/packets_recv", int) if nic else None)
    got = {r.msg_id: (r.box, r.load15, r.idle, r.space_total, r.data_packets_recv)
           for r in JOBS["host_metric_pivot"](spark, root).collect()}
    assert got == want


# ---- frames: filters and single-kind decoders ---------------------------------------------

def test_frame_filters_and_decoders_match_python(spark, root):
    frames = _table(root, "captured_frames")

    def kept_ip(b):
        if _u(b, 12, 2) != 0x0800 or len(b) < 15 or b[14] >> 4 != 4:
            return False
        l4 = 14 + (b[14] & 15) * 4
        proto = _u(b, 23, 1)
        if proto not in (1, 6, 17) or l4 > len(b):
            return False
        hlen = ((_u(b, l4 + 12, 1) or 0) >> 4) * 4 if proto == 6 else 8
        if proto == 6 and _u(b, l4 + 12, 1) is None:
            return False
        return l4 + hlen <= len(b) and min(14 + _u(b, 16, 2), len(b)) - (l4 + hlen) >= 7

    def kept_vxlan(b):
        if _u(b, 12, 2) != 0x0800 or len(b) < 15 or b[14] >> 4 != 4 or _u(b, 23, 1) != 17:
            return False
        l4 = 14 + (b[14] & 15) * 4
        return l4 + 8 <= len(b) and _u(b, l4 + 2, 2) == 4789

    want_ip = Counter(r["collectiontime"] for r in frames if kept_ip(bytes(r["frame"])))
    want_vx = Counter(r["collectiontime"] for r in frames if kept_vxlan(bytes(r["frame"])))
    assert Counter(r.collectiontime for r in JOBS["filter_ip_frames"](spark, root).collect()) == want_ip
    assert Counter(r.collectiontime for r in JOBS["filter_vxlan_frames"](spark, root).collect()) == want_vx
    ip_rows = JOBS["decode_ip_frames"](spark, root).collect()
    assert Counter(r.collectiontime for r in ip_rows) == want_ip
    by_time = {r["collectiontime"]: bytes(r["frame"]) for r in frames}
    for r in ip_rows:
        b = by_time[r.collectiontime]
        assert (r.src_host, r.dest_host, r.protocol, r.databytes) == (_ip(b, 26), _ip(b, 30), b[23], _u(b, 16, 2))
    vx_rows = JOBS["decode_vxlan_frames"](spark, root).collect()
    whole = Counter(t for t, n in want_vx.items() for _ in range(n)
                    if 14 + (by_time[t][14] & 15) * 4 + 16 <= len(by_time[t]))
    assert Counter(r.collectiontime for r in vx_rows) == whole
    for r in vx_rows:
        b = by_time[r.collectiontime]
        l4 = 14 + (b[14] & 15) * 4
        assert (r.vni, r.src_host_port, r.databytes) == (_u(b, l4 + 12, 3), _u(b, l4, 2), _u(b, 16, 2))


# ---- outputs without a fixed format -------------------------------------------------------
