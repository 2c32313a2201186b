"""Plain-Python statements of what the file and upload jobs return.

Each function walks a table loaded with pyarrow, row by row, exactly as the
job's definition reads; tests compare the Spark jobs with these.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections import defaultdict

import pyarrow.parquet as pq

BAG_NAME = re.compile(r"^([0-9]+)_([0-9]+)\.bin$")
DETECTOR_ID = "plate-2stage-v1"


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def sha1(b: bytes) -> str:
    return hashlib.sha1(b).hexdigest()


def bag_payloads(content: bytes):
    """Payloads of a bag, or None when it ends inside a record or has a negative length."""
    out, pos = [], 0
    while pos < len(content):
        if pos + 4 > len(content):
            return None
        (n,) = struct.unpack_from("<i", content, pos)
        pos += 4
        if n < 0 or pos + n > len(content):
            return None
        out.append(content[pos:pos + n])
        pos += n
    return out


def scan_landing_bags(folder):
    out = []
    for r in rows(folder, "landing_bags"):
        path = r["path"]
        m = BAG_NAME.match(path.rsplit("/", 1)[-1])
        if not m:
            continue
        up = path.rsplit("/", 1)[0]
        out.append((path, up, up.rsplit("/", 1)[-1], int(m.group(1)), int(m.group(2)), r["length"]))
    return out


def unpack_landing_bags(folder):
    out = []
    for r in rows(folder, "landing_bags"):
        m = BAG_NAME.match(r["path"].rsplit("/", 1)[-1])
        if not m:
            continue
        payloads = bag_payloads(r["content"])
        if payloads is None:
            continue
        for k, p in enumerate(payloads):
            out.append((r["path"], int(m.group(1)) + k, len(p), sha1(p)))
    return out


def latest_uploads(folder):
    by_id = {}
    for r in rows(folder, "uploads"):
        by_id[r["upload_id"]] = r
    per_video = defaultdict(list)
    for r in by_id.values():
        vid = r["video_name"].strip()
        if not vid or "/" in vid or "\\" in vid or ".." in vid:
            continue
        per_video[vid].append(r)
    out = []
    for vid, ups in per_video.items():
        best = max(ups, key=lambda u: (u["completed_at"], u["upload_id"]))
        out.append((vid, best["upload_id"], best["bag_dir"], best["n_frames"], best["completed_at"], len(ups)))
    return out


def ingest_landing_bags(folder):
    latest = {bag_dir: (vid, uid) for vid, uid, bag_dir, _, _, _ in latest_uploads(folder)}
    out = []
    for r in rows(folder, "landing_bags"):
        up, name = r["path"].rsplit("/", 1)
        m = BAG_NAME.match(name)
        if not m or up not in latest:
            continue
        payloads = bag_payloads(r["content"])
        if payloads is None:
            continue
        vid, uid = latest[up]
        for k, p in enumerate(payloads):
            out.append((vid, int(m.group(1)) + k, uid, p, len(p), sha1(p)))
    return out


def capture_records(content: bytes):
    """(name, payloads) of a recorded upload; payloads is None when it is invalid."""
    dot = content.find(b".")
    if dot < 0:
        return None, None
    seen, pos, end = 0, dot + 1, None
    while pos < len(content):
        if content[pos] != ord("."):
            seen += 1
            if seen == 3:
                end = pos + 1
                break
        pos += 1
    if end is None:
        return None, None
    name = content[:end].decode("latin-1")
    out, pos = [], end
    while pos < len(content):
        if pos + 16 > len(content):
            return name, None
        field = content[pos:pos + 16].strip(b" ")
        if not field or not all(48 <= c <= 57 for c in field):
            return name, None
        n = int(field)
        pos += 16
        if pos + n > len(content):
            return name, None
        out.append(content[pos:pos + n])
        pos += n
    return name, out


def ingest_capture_files(folder):
    out = []
    for r in rows(folder, "capture_files"):
        name, payloads = capture_records(r["content"])
        if payloads is None:
            continue
        for k, p in enumerate(payloads):
            out.append((r["path"], name, k, len(p), sha1(p)))
    return out


def unique_frames(folder):
    """One archived frame per (video_name, frame_idx): the row with the smallest image_id."""
    best = {}
    for r in rows(folder, "archived_frames"):
        k = (r["video_name"], r["frame_idx"])
        if k not in best or r["image_id"] < best[k]["image_id"]:
            best[k] = r
    return best


def repack_archived_bags(folder):
    bags = defaultdict(list)
    for (v, i), r in unique_frames(folder).items():
        bags[(v, i // 204)].append((i, len(r["payload"])))
    out = []
    for (v, b), fr in bags.items():
        idx = [i for i, _ in fr]
        out.append((v, 204 * b, 204 * b + 203, len(fr), sum(n for _, n in fr) + 4 * len(fr), min(idx), max(idx)))
    return out


def snapshot(folder, lower_hex_only=True):
    """sha1 -> verdict: latest run per hash of one detector, true winning a tie."""
    best = {}
    for r in rows(folder, "verdict_cache"):
        if r["detector_id"] != DETECTOR_ID:
            continue
        if lower_hex_only and not re.fullmatch(r"[0-9a-f]{40}", r["sha1"]):
            continue
        k = r["sha1"]
        cand = (r["run_id"], r["has_plate"])
        if k not in best or cand > best[k]:
            best[k] = cand
    return {k: v[1] for k, v in best.items()}


def bridge(indices, max_gap=13):
    """Sorted indices with every gap of at most max_gap between consecutive ones filled."""
    xs = sorted(set(indices))
    out = []
    for a, b in zip(xs, xs[1:] + [None]):
        out.append(a)
        if b is not None and b - a <= max_gap:
            out.extend(range(a + 1, b))
    return out


def write_plate_frame_lists(folder):
    snap = snapshot(folder, lower_hex_only=False)
    pos = defaultdict(set)
    videos = set()
    for r in rows(folder, "archived_frames"):
        videos.add(r["video_name"])
        if snap.get(sha1(r["payload"])):
            pos[r["video_name"]].add(r["frame_idx"])
    out = []
    for v in videos:
        for n, i in enumerate(bridge(pos[v]), start=1):
            out.append((v, n, i))
    return out


def _stem(path):
    return int(path.rsplit("/", 1)[-1].removesuffix(".txt"))


def _num(s, kind):
    try:
        if kind is int:
            return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else None
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
            return None
        return float(s)
    except ValueError:
        return None


def read_box_label_files(folder):
    out = []
    for r in rows(folder, "box_label_files"):
        det = 0
        for line in r["text"].split("\n"):
            f = line.strip().split()
            if not f:
                continue
            if len(f) < 5:
                continue
            cls = _num(f[0], int)
            nums = [_num(x, float) for x in f[1:5]]
            prob = _num(f[5], float) if len(f) == 6 else None
            if cls is None or None in nums or (len(f) == 6 and prob is None):
                continue
            cx, cy, w, h = nums
            out.append((_stem(r["path"]), det, cls, prob, cx - w / 2, cy - h / 2, cx + w / 2, cy + h / 2))
            det += 1
    return out


def write_box_label_files(folder):
    out = []
    for image_id, det, cls, prob, x1, y1, x2, y2 in read_box_label_files(folder):
        vals = [(x1 + x2) / 2, (y1 + y2) / 2, x2 - x1, y2 - y1] + ([prob] if prob is not None else [])
        out.append((image_id, det, " ".join([str(cls)] + [f"{v:.6f}" for v in vals])))
    return out


def box_label_geometry(folder):
    out = []
    for image_id, det, _, _, x1, y1, x2, y2 in read_box_label_files(folder):
        w, h = x2 - x1, y2 - y1
        out.append((image_id, det, w, h, (x1 + x2) / 2, (y1 + y2) / 2, w * h, x2, y1, x1, y2))
    return out


def read_shape_files(folder):
    out = []
    for r in rows(folder, "shape_files"):
        sid = 0
        for line in r["text"].split("\n"):
            line = line.strip()
            if not line:
                continue
            f = line.split(",")
            n = _num(f[0], int)
            if n is None or n < 0 or len(f) < 2 * n + 1:
                continue
            xs = [_num(v, float) for v in f[1:1 + n]]
            ys = [_num(v, float) for v in f[1 + n:1 + 2 * n]]
            if None in xs or None in ys:
                continue
            text = f[2 * n + 1] if len(f) > 2 * n + 1 else ""
            out.append((_stem(r["path"]), sid, [(x, y) for x, y in zip(xs, ys)], text))
            sid += 1
    return out


def write_shape_files(folder):
    out = []
    line_no = defaultdict(int)
    for image_id, _, pts, text in read_shape_files(folder):
        if len(pts) < 3:
            continue
        body = f"{len(pts)}," + "".join(f"{x:.6f}," for x, _ in pts) + "".join(f"{y:.6f}," for _, y in pts)
        out.append((image_id, line_no[image_id], body + text + ","))
        line_no[image_id] += 1
    return out


def bright_plate(payload: bytes) -> bool:
    """The stand-in detector: some decoded pixel equals 255."""
    from framesift.functions.png import decode_image
    pixels = decode_image(payload)
    return bool(pixels is not None and pixels.size > 0 and int(pixels.max()) >= 255)


def resolve_frames(frames: dict, snap: dict, stride=6, size=204, detector=None):
    """(video, idx) -> (verdict, origin) over unique frames {(video, idx): payload}."""
    detector = detector or bright_plate
    hashes = {k: sha1(p) for k, p in frames.items()}
    det = {}

    def d(k):
        h = hashes[k]
        if h not in det:
            det[h] = detector(frames[k])
        return det[h]

    def key_verdict(k):
        h = hashes[k]
        return snap[h] if h in snap else d(k)

    out = {}
    for (v, i), p in frames.items():
        h = hashes[(v, i)]
        if h in snap:
            out[(v, i)] = (snap[h], "cache")
        elif i % stride == 0:
            out[(v, i)] = (d((v, i)), "detected")
        elif any(hashes.get((v, k)) == h for k in range(i - i % size, i) if k % stride == 0):
            out[(v, i)] = (d((v, i)), "repeat")
        elif (v, i - i % stride) in frames:
            out[(v, i)] = (key_verdict((v, i - i % stride)), "inherited")
        else:
            out[(v, i)] = (None, "missing")
    return out


def _archive_payloads(folder):
    return {k: r["payload"] for k, r in unique_frames(folder).items()}


def bridged(resolved):
    per_video = defaultdict(list)
    for (v, i), (verdict, _) in resolved.items():
        if verdict:
            per_video[v].append(i)
    return [(v, i) for v, xs in per_video.items() for i in bridge(xs)]


def plate_frames_cold(folder):
    return bridged(resolve_frames(_archive_payloads(folder), {}))


def plate_frames_warm(folder):
    return bridged(resolve_frames(_archive_payloads(folder), snapshot(folder)))


def resolve_frame_verdicts(folder):
    return [(v, i, verdict, origin)
            for (v, i), (verdict, origin) in resolve_frames(_archive_payloads(folder), snapshot(folder)).items()]


def plate_run_summary(folder):
    frames = _archive_payloads(folder)
    resolved = resolve_frames(frames, snapshot(folder))
    result = defaultdict(int)
    for v, _ in bridged(resolved):
        result[v] += 1
    out = []
    for v in {v for v, _ in frames}:
        mine = {k: x for k, x in resolved.items() if k[0] == v}
        n = lambda o: sum(1 for _, origin in mine.values() if origin == o)
        pos = sum(1 for verdict, _ in mine.values() if verdict)
        calls = len({sha1(frames[k]) for k, (_, o) in mine.items() if o == "detected"})
        out.append((v, len(mine), n("cache"), n("detected"), n("repeat"), n("inherited"), n("missing"),
                    pos, result[v], result[v] - pos, calls))
    return out


def run_detector_on_keyframes(folder):
    cached = {r["sha1"] for r in rows(folder, "verdict_cache") if r["detector_id"] == DETECTOR_ID}
    out = {}
    for r in rows(folder, "archived_frames"):
        if r["frame_idx"] % 6 == 0:
            h = sha1(r["payload"])
            if h not in cached:
                c = int(bright_plate(r["payload"]))
                out[h] = (h, c, c > 0)
    return list(out.values())


def _upload_frames(folder):
    return {(v, i): p for v, i, _, p, _, _ in ingest_landing_bags(folder)}


def plate_frames_from_uploads(folder):
    return bridged(resolve_frames(_upload_frames(folder), snapshot(folder)))


def plate_frames_from_captures(folder):
    newest = {}
    for r in rows(folder, "capture_files"):
        name, payloads = capture_records(r["content"])
        if payloads is None:
            continue
        key = (r["modification_time"], r["path"])
        if name not in newest or key > newest[name][0]:
            newest[name] = (key, payloads)
    frames = {(name, i): p for name, (_, payloads) in newest.items() for i, p in enumerate(payloads)}
    return bridged(resolve_frames(frames, snapshot(folder)))


def _gray(payload):
    from framesift.functions.png import decode_image, to_gray
    pixels = decode_image(payload)
    return None if pixels is None else to_gray(pixels)


def decode_frame_images(folder):
    from framesift.functions.png import image_info
    out = {}
    for r in rows(folder, "archived_frames"):
        info = image_info(r["payload"])
        if info is None:
            out[r["image_id"]] = (r["image_id"], False, None, None, None, False)
        else:
            w, h, c = info
            out[r["image_id"]] = (r["image_id"], True, w, h, 1 if c in (1, 2) else 3,
                                  w == r["width"] and h == r["height"])
    return list(out.values())


def _frames_by_id(folder):
    return {r["image_id"]: r for r in rows(folder, "archived_frames")}


def crop_vehicle_regions(folder):
    import numpy as np
    frames = _frames_by_id(folder)
    out = []
    for d in rows(folder, "detections"):
        s = np.float32(d["score"])
        if d["class_id"] not in (2, 3, 4, 6, 8) or np.isnan(s) or not s > np.float32(0.3):
            continue
        f = frames.get(d["image_id"])
        gray = None if f is None else _gray(f["payload"])
        if gray is None:
            continue
        h, w = gray.shape
        b = d["box"]
        left, top = max(int(b["x1"] * w), 0), max(int(b["y1"] * h), 0)
        right, bottom = min(int(b["x2"] * w), w - 1), min(int(b["y2"] * h), h - 1)
        cw, ch = right - left, bottom - top
        if cw <= 0 or ch <= 0:
            continue
        total = sum(int(gray[y, x]) for y in range(top, top + ch) for x in range(left, left + cw))
        out.append((d["image_id"], d["det_id"], left, top, cw, ch, total))
    return list(set(out))


def crop_label_regions(folder):
    import math
    frames = _frames_by_id(folder)
    out = []
    for image_id, det, _, _, x1, y1, x2, y2 in read_box_label_files(folder):
        f = frames.get(image_id)
        gray = None if f is None else _gray(f["payload"])
        if gray is None:
            continue
        h, w = gray.shape
        left, top, right, bottom = math.floor(x1 * w), math.floor(y1 * h), math.ceil(x2 * w), math.ceil(y2 * h)
        cw, ch = right - left, bottom - top
        if cw <= 0 or ch <= 0:
            continue
        n_out, total = 0, 0.0
        for y in range(top, bottom):
            for x in range(left, right):
                if 0 <= x < w and 0 <= y < h:
                    total += int(gray[y, x]) / 255
                else:
                    n_out += 1
                    total += 0.5
        out.append((image_id, det, cw, ch, n_out, total))
    return list(set(out))


def _yolo_boxes(folder):
    import numpy as np
    f32 = np.float32
    sizes = {r["image_id"]: (r["width"], r["height"]) for r in rows(folder, "archived_frames")}
    out = []
    for d in rows(folder, "detections"):
        if d["image_id"] not in sizes:
            continue
        W, H = sizes[d["image_id"]]
        b = d["box"]
        vals = [f32((b["x1"] + b["x2"]) / 2), f32((b["y1"] + b["y2"]) / 2), f32(b["x2"] - b["x1"]),
                f32(b["y2"] - b["y1"])]
        score = f32(d["score"])
        if np.isnan(score) or not score > f32(0.5):
            continue
        cx, cy = int(vals[0] * f32(W)), int(vals[1] * f32(H))
        bw, bh = int(vals[2] * f32(W)), int(vals[3] * f32(H))
        out.append((d["image_id"], d["det_id"], cx - int(bw / 2), cy - int(bh / 2), bw, bh, float(score)))
    return out


def decode_yolo_rows(folder):
    return _yolo_boxes(folder)


def _iou(a, b):
    ax1, ay1, ax2, ay2 = a
    bx1, by1, bx2, by2 = b
    if ax2 < ax1 or ay2 < ay1 or bx2 < bx1 or by2 < by1:
        return None
    iw = max(min(ax2, bx2) - max(ax1, bx1), 0)
    ih = max(min(ay2, by2) - max(ay1, by1), 0)
    inter = iw * ih
    union = (ax2 - ax1) * (ay2 - ay1) + (bx2 - bx1) * (by2 - by1) - inter
    return None if union == 0 else inter / union


def greedy_keep(boxes, threshold):
    """boxes: [(score, det_id, corners)]; kept in score order unless IoU > threshold with a kept box."""
    kept = []
    for score, det, corners in sorted(boxes, key=lambda b: (-b[0], b[1])):
        if not any((v := _iou(k, corners)) is not None and v > threshold for k in kept):
            kept.append(corners)
    return kept


def yolo_plate_counts(folder):
    per = defaultdict(list)
    for image_id, det, left, top, w, h, score in _yolo_boxes(folder):
        per[image_id].append((score, det, (left, top, left + w, top + h)))
    ids = {r["image_id"] for r in rows(folder, "archived_frames")}
    return [(i, len(greedy_keep(per[i], 0.4)), len(greedy_keep(per[i], 0.4)) > 0) for i in ids]


def _targets(pts, dim, stride=16):
    import math
    import numpy as np
    n = dim / stride
    side = (dim + 40) / 2 / stride
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    tl, br = (min(xs), min(ys)), (max(xs), max(ys))
    w, h = br[0] - tl[0], br[1] - tl[1]
    out = []
    for y in range(math.floor(max(tl[1], 0) * n), math.ceil(min(br[1], 1) * n)):
        for x in range(math.floor(max(tl[0], 0) * n), math.ceil(min(br[0], 1) * n)):
            cx, cy = (x + 0.5) / n, (y + 0.5) / n
            v = _iou((tl[0], tl[1], br[0], br[1]), (cx - w / 2, cy - h / 2, cx + w / 2, cy + h / 2))
            if v is not None and v > 0.5:
                corners = [float(np.float32(c)) for px, py in pts
                           for c in ((px * n - (x + 0.5)) / side, (py * n - (y + 0.5)) / side)]
                out.append((y, x, corners))
    return out


def encode_plate_targets(folder):
    return [(i, s, y, x, 1.0, c) for i, s, pts, _ in read_shape_files(folder) if len(pts) == 4
            for y, x, c in _targets(pts, 208)]


def plate_detection_loss(folder):
    import math
    first = {}
    for i, s, pts, _ in read_shape_files(folder):
        if len(pts) == 4 and (i not in first or s < first[i][0]):
            first[i] = (s, pts)
    regions = defaultdict(list)
    for c in rows(folder, "plate_cells"):
        if c["in_w"] == c["in_h"]:
            regions[(c["image_id"], c["det_id"])].append(c)
    clip = lambda p: min(max(float(p), 1e-9), 1.0)
    out = []
    for (i, d), cells in regions.items():
        dim = cells[0]["in_w"]
        tg = {(y, x): c for y, x, c in _targets(first[i][1], dim)} if i in first else {}
        loss, npos = 0.0, 0
        for c in cells:
            t = tg.get((c["cell_y"], c["cell_x"]))
            if t is None:
                loss -= math.log(clip(c["p_bg"]))
                continue
            npos += 1
            a = [float(v) for v in c["affine"]]
            q = []
            for u, v in ((-0.5, -0.5), (0.5, -0.5), (0.5, 0.5), (-0.5, 0.5)):
                q += [max(a[0], 0) * u + a[1] * v + a[2], a[3] * u + max(a[4], 0) * v + a[5]]
            loss += sum(abs(t[k] - q[k]) for k in range(8)) - math.log(clip(c["p_obj"]))
        out.append((i, d, npos, loss))
    return out


def stream_landing_frames(folder):
    return [(p.rsplit("/", 1)[0], p.rsplit("/", 1)[0].rsplit("/", 1)[-1], i, n, h)
            for p, i, n, h in unpack_landing_bags(folder)]


def stream_plate_frames(folder):
    """Records handled one at a time in (completed_at, upload_id) order, the cache growing."""
    by_id = {r["upload_id"]: r for r in rows(folder, "uploads")}
    records = []
    for r in by_id.values():
        vid = r["video_name"].strip()
        if vid and "/" not in vid and "\\" not in vid and ".." not in vid:
            records.append((r["completed_at"], r["upload_id"], vid, r["bag_dir"]))
    records.sort()
    bags = defaultdict(list)
    for r in rows(folder, "landing_bags"):
        up, name = r["path"].rsplit("/", 1)
        m = BAG_NAME.match(name)
        payloads = bag_payloads(r["content"]) if m else None
        if payloads is not None:
            bags[up].extend((int(m.group(1)) + k, p) for k, p in enumerate(payloads))
    cache = dict(snapshot(folder))
    latest = {}
    for _, uid, vid, bag_dir in records:
        frames = {}
        for i, p in bags[bag_dir]:
            k = (vid, i)
            if k not in frames or sha1(p) < sha1(frames[k]):
                frames[k] = p
        resolved = resolve_frames(frames, cache)
        for (v, i), p in frames.items():
            if i % 6 == 0 and sha1(p) not in cache:
                cache[sha1(p)] = bright_plate(p)
        latest[vid] = bridged(resolved)
    return [row for rows_ in latest.values() for row in rows_]


def contour_boxes(folder):
    from framesift.operators.edges import contour_points
    out = set()
    for r in rows(folder, "archived_frames"):
        gray = _gray(r["payload"])
        if gray is None:
            continue
        cid, xs, ys = contour_points(gray)
        for c in set(cid.tolist()):
            sel = cid == c
            x, y = xs[sel], ys[sel]
            w, h = int(x.max() - x.min()), int(y.max() - y.min())
            if sel.sum() >= 4 and w > 25 and h > 15:
                out.add((r["image_id"], c, int(sel.sum()), int(x.min()), int(y.min()), w, h))
    return list(out)


def detect_edges(folder):
    counts = defaultdict(int)
    for box in contour_boxes(folder):
        counts[box[0]] += 1
    ids = {r["image_id"] for r in rows(folder, "archived_frames")}
    return [(i, counts[i], counts[i] > 0) for i in ids]


def plate_segments(folder):
    out = []
    per = defaultdict(list)
    for v, i in plate_frames_warm(folder):
        per[v].append(i)
    for v, xs in per.items():
        xs.sort()
        start = prev = xs[0]
        for i in xs[1:] + [None]:
            if i is not None and i == prev + 1:
                prev = i
                continue
            out.append((v, start, prev, prev - start + 1))
            if i is not None:
                start = prev = i
    return out
