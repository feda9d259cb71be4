"""Personal data in whole texts: exact patterns, and a trained tagger for what they miss.

The patterns find e-mail and IP addresses, card numbers (with a valid check digit) and phone numbers.
Their spans in a bounded sample of documents label the characters that a bidirectional LSTM with CRF
transitions learns from. It reads overlapping windows wherever a text has a digit or an @, without which
none of these kinds exists. Scores of windows that overlap are averaged, and one decoding runs over each
whole stretch, so no window edge splits a span. Sure spans that touch no pattern's span are added.

Null and empty texts hold nothing. Repeated rows get equal results.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.llm import tagger
from heliotel.llm import words as W

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE, AROUND = 64, 32, 24
#: Documents that the tagger learns from at most, windows of each, and the mean chance that an added span needs.
SAMPLE, WINDOWS_EACH, SURE = 4_000, 4, 0.97
BATCH = 512
_TRIGGER = re.compile(r"[0-9@]")
_NAME_END, _DOMAIN = re.compile(r"[A-Za-z0-9._%+-]"), re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str):
    last = 0
    for at in re.finditer("@", text):
        begin = at.start()
        while begin > last and _NAME_END.match(text[begin - 1]):
            begin -= 1
        domain = _DOMAIN.match(text, at.start())
        if domain and begin < at.start():
            yield begin, domain.end()
        last = domain.end() if domain and begin < at.start() else at.end()


def _is_card(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all spans that the patterns find, in order; each kind by itself, leftmost first."""
    if not _TRIGGER.search(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(re.sub("[ -]", "", m[0]))]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text around digits and @."""
    out = []
    for m in _TRIGGER.finditer(text):
        a, b = max(0, m.start() - AROUND), min(len(text), m.start() + AROUND)
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], b
        else:
            out.append((a, b))
    return out


def _windows(ids: np.ndarray) -> np.ndarray:
    """Overlapping windows over one stretch, padded to full ones."""
    n = max(1, -(-(len(ids) - WINDOW) // STRIDE) + 1)
    held = np.zeros((n - 1) * STRIDE + WINDOW, ids.dtype)
    held[:len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(held, WINDOW)[::STRIDE]


def _tags(text: str) -> np.ndarray:
    """0 outside; 1 + 2 * kind begins a span, one more goes on with it."""
    out = np.zeros(len(text), np.int64)
    for a, kind, b in reversed(patterns(text)):
        out[a:b], out[a] = 2 + 2 * kind, 1 + 2 * kind
    return out


def learn(texts: list[str]) -> tagger.Tagger:
    """Train on windows of the texts, labelled by the patterns."""
    x, y = [], []
    for text in texts:
        for a, b in stretches(text)[:WINDOWS_EACH]:
            x.append(_windows(tagger.character_ids(text[a:b]))[0])
            y.append(_windows(_tags(text)[a:b])[0])
    return tagger.train(np.array(x).reshape(-1, WINDOW), np.array(y).reshape(-1, WINDOW), 1 + 2 * len(KINDS))


def tagged(texts: list[str], model: tagger.Tagger) -> list[list[tuple[int, int, int]]]:
    """Sure spans (start, kind, end) that the tagger finds in each text."""
    parts = [(k, a, b) for k, text in enumerate(texts) for a, b in stretches(text)]
    parts.sort(key=lambda p: p[2] - p[1])
    out = [[] for _ in texts]
    low = 0
    while low < len(parts):
        high, size = low, 0
        while high < len(parts) and (high == low or size + (parts[high][2] - parts[high][1]) // STRIDE < BATCH):
            size += (parts[high][2] - parts[high][1]) // STRIDE + 1
            high += 1
        held = [_windows(tagger.character_ids(texts[k][a:b])) for k, a, b in parts[low:high]]
        scores = np.concatenate([model.scores(part.T) for part in np.array_split(np.concatenate(held), -(-sum(map(len, held)) // BATCH))], 1)
        longest = max(b - a for _, a, b in parts[low:high]) + WINDOW
        total, seen = np.zeros((longest + STRIDE, high - low, scores.shape[2])), np.zeros((longest + STRIDE, high - low, 1))
        w = 0
        for col, windows in enumerate(held):
            for k in range(len(windows)):
                total[k * STRIDE:k * STRIDE + WINDOW, col] += scores[:, w]
                seen[k * STRIDE:k * STRIDE + WINDOW, col] += 1
                w += 1
        total /= np.maximum(seen, 1)
        tags = model.decode(total)
        chance = np.exp(total - total.max(2, keepdims=True))
        chance = np.take_along_axis(chance / chance.sum(2, keepdims=True), tags[:, :, None], 2)[:, :, 0]
        for col, (k, a, b) in enumerate(parts[low:high]):
            line = tags[:b - a, col]
            begins = np.flatnonzero((line > 0) & ((line % 2 == 1) | (np.append(0, line[:-1]) == 0)))
            for s in begins:
                kind, e = (line[s] - 1) // 2, s + 1
                while e < len(line) and line[e] == 2 + 2 * kind:
                    e += 1
                if chance[s:e, col].mean() >= SURE and _TRIGGER.search(texts[k], a + s, a + e) and e - s > 6:
                    out[k].append((int(a + s), int(kind), int(a + e)))
        low = high
    return [sorted(x) for x in out]


def find_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal``: the patterns' spans (base) and those spans with the tagger's (spans), each in order."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = docs.select(text.alias("text")).where("text rlike '[0-9@]'")
    rate = min(1.0, SAMPLE / max(marked.count(), 1))
    sample = marked.where(F.expr(f"pmod(xxhash64(text), 1000000) < {rate * 1_000_000}")).distinct()
    model = docs.sparkSession.sparkContext.broadcast(learn(sorted(r["text"] for r in sample.toLocalIterator())))
    spans = "array<struct<start: long, kind: int, end: long>>"
    schema = pa.struct([(n, pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))) for n in ("base", "spans")])

    @F.arrow_udf(f"base {spans}, spans {spans}")
    def find(text: pa.Array) -> pa.Array:
        out = []
        for low, high in W.parts(text, 4 << 20):
            texts = text[low:high].to_pylist()
            for base, more in zip(map(patterns, texts), tagged(texts, model.value)):
                new = [m for m in more if all(m[2] <= a or m[0] >= b for a, _, b in base)]
                out.append({n: [dict(zip(("start", "kind", "end"), s)) for s in x] for n, x in (("base", base), ("spans", sorted(base + new)))})
        return pa.array(out, schema)

    return docs.withColumn("personal", find(text))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Number of spans of each kind that the patterns find, their digest, and all spans with the tagger's."""
    names = f"array({', '.join(repr(k) for k in KINDS)})"
    listed = lambda of: f"array_join(transform({of}, s -> concat_ws(':', {names}[s.kind], s.start, s.end)), ',')"
    return find_spans(docs.select("doc_id", "text")).selectExpr(
        "doc_id", *[f"cast(size(filter(personal.base, s -> s.kind = {k})) as long) n_{name}" for k, name in enumerate(KINDS)],
        f"sha2({listed('personal.base')}, 256) base_sha256", f"{listed('personal.spans')} spans")
