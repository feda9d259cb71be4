"""Toxicity by nearest labelled examples, with exact TF-IDF cosines from a block-max inverted index.

Every word of every example is a term. So are word beginnings of four to seven bytes, and terms found twice
or three times in a text, where a log-likelihood test on the labelled sample says that they speak for
toxicity: inflected forms of one insult then meet. Such leaning terms weigh their full TF-IDF, the others
EVERYDAY of it, so a text without any leaning term is compared by all its words and a copy of an example has
cosine 1 with it. Words that no example holds count in a text's length.

The index holds the examples' vectors by term, in blocks of examples with their largest weight. A search
reads a text's heaviest terms until the others cannot bring an example to LEAST_COSINE, leaves out blocks
whose largest weights do not reach it, and works out the exact cosines of the examples that remain. The votes
of the NEAREST, weighted by cosine and eased towards the rate among examples without a leaning term, give
the score; the nearest examples are its evidence.

Texts with no example within LEAST_COSINE, null and empty ones too, get that rate. Repeated rows get equal
scores; of equally near examples the first by doc_id count. An empty table gives an empty result.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.llm import words as W
from heliotel.llm.labelled import SAMPLE, held_out, training_texts

NEAREST, BLOCK, TOXIC = 15, 64, 0.5
#: Log-likelihood ratio that a term must reach, and the fewest examples that hold it.
LEAST_RATIO, LEAST_EXAMPLES = 20.0, 4
STEMS = (4, 5, 6, 7)
#: Results that a worker keeps for further copies of a text.
REMEMBERED = 20_000
#: Weight of a term that does not lean, and the smallest cosine at which an example has a vote.
EVERYDAY, LEAST_COSINE = 0.05, 0.5
#: What a text's lighter terms may add to a cosine at most; they are read for promising examples only.
TAIL = 0.3
#: What turns a term's key into that of the term found once, twice and three times.
_TIMES = np.array([0, 0x5851F42D4C957F2D, 0x14057B7EF767814F], np.uint64)
_GAP = np.array([not (c >= 128 or 48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122) for c in range(256)])
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32


def terms(text: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys of all terms, repeats included, each one's text, and how many of them, which come first, are whole words."""
    data, at = W.text_bytes(text)
    data = _LOWERED[data]
    found = W.split_words(data, at, gap=_GAP)
    owner = found.text()
    keys, texts = [found.key], [owner]
    for n in STEMS:
        long = found.end - found.start > n
        keys.append(W.mix(W.span_keys(data, found.start[long], found.start[long] + n)))
        texts.append(owner[long])
    return np.concatenate(keys), np.concatenate(texts), len(owner)


def repeated(keys: np.ndarray, owner: np.ndarray, times: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Each term once for each text, with the terms for two and up to ``times`` times where they apply."""
    _, at, n = np.unique(W.mix(keys + W.mix(owner.astype(np.uint64))), return_index=True, return_counts=True)
    return (np.concatenate([keys[at[n > k]] ^ _TIMES[k] for k in range(times)]), np.concatenate([owner[at[n > k]] for k in range(times)]))


class Terms:
    """The terms of the labelled examples: leaning ones first, then all words, both as sorted keys."""

    def __init__(self, leaning: np.ndarray, words: np.ndarray, idf: np.ndarray, unknown: float):
        self.leaning, self.words, self.idf, self.unknown = leaning, words, idf, unknown
        self.watched = np.unique(leaning[:, None] ^ _TIMES)

    def of(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts and their terms, in order, and how many different words of each text no example holds."""
        keys, owner, n_words = terms(text)
        words, of_word = repeated(keys[:n_words], owner[:n_words], 1)
        at, known = place(self.words, words)
        mine = place(self.watched, keys)[1]
        leaning, of_leaning = repeated(keys[mine], owner[mine])
        lean, held = place(self.leaning, leaning)
        row = np.concatenate([of_leaning[held], of_word[known]])
        term = np.concatenate([lean[held], at[known] + len(self.leaning)])
        order = np.lexsort((term, row))
        return row[order], term[order], np.bincount(of_word[~known], minlength=len(text))

    def weights(self, row: np.ndarray, term: np.ndarray, unknown: np.ndarray) -> np.ndarray:
        """Weights of each text's terms in a vector of length 1."""
        weight = self.idf[term]
        return weight / np.sqrt(np.bincount(row, weight ** 2, len(unknown)) + unknown * self.unknown ** 2)[row]


def place(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key would stand in a sorted table, and whether it does."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``low`` up to its ``high``, one range after the other."""
    n = high - low
    return np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)


class Index:
    """Labelled examples by term, and the terms of each example. Only the latter travel; each worker builds the rest."""

    def __init__(self, known: Terms, begin: np.ndarray, term: np.ndarray, label: np.ndarray, ids: np.ndarray):
        """``term``: the terms of example i from begin[i] up to begin[i + 1]."""
        self.known, self.begin, self.term, self.label, self.ids = known, begin, term.astype(np.int32), label, ids
        example = np.repeat(np.arange(len(label), dtype=np.int32), np.diff(begin))
        self.of_term = known.weights(example, term, np.zeros(len(label))).astype(np.float32)
        bare = np.bincount(example[term < len(known.leaning)], minlength=len(label)) == 0
        self.base = float((label[bare].sum() + 0.5) / (bare.sum() + 10)) if len(label) else 0.5
        order = np.argsort(self.term, kind="stable")
        self.example, self.weight, by_term = example[order], self.of_term[order], self.term[order]
        # Postings of one term and block: first[slot] up to first[slot + 1]; a term's slots: slots[t] up to slots[t + 1].
        block = self.example // BLOCK
        new = np.flatnonzero((np.diff(by_term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        self.first, self.block = np.append(new, len(by_term)).astype(np.int32), block[new]
        self.most = np.maximum.reduceat(self.weight, new) if len(new) else np.empty(0)
        self.slots = np.searchsorted(by_term[new], np.arange(len(known.idf) + 1))
        self.asked = np.zeros(len(known.idf))
        self.seen: dict = {}

    def __reduce__(self):
        return Index, (self.known, self.begin, self.term, self.label, self.ids)

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The NEAREST examples with the largest cosines from LEAST_COSINE on, exactly."""
        order = np.argsort(-weight, kind="stable")
        rest = np.sqrt(np.cumsum((weight[order] ** 2)[::-1])[::-1])  # what a term and all lighter ones can add
        heavy = order[:np.count_nonzero(rest >= TAIL)]
        if not len(heavy) or rest[0] < LEAST_COSINE:
            return np.empty(0, np.int64), np.empty(0)
        left = rest[len(heavy)] if len(heavy) < len(rest) else 0.0
        low, high = self.slots[term[heavy]], self.slots[term[heavy] + 1]
        slot, by = ranges(low, high), np.repeat(weight[heavy], high - low)
        bound = np.bincount(self.block[slot], by * self.most[slot], 1 + len(self.label) // BLOCK) + left
        open_ = bound[self.block[slot]] >= LEAST_COSINE - 1e-6
        low, high = self.first[slot[open_]], self.first[slot[open_] + 1]
        at = ranges(low, high)
        part = np.bincount(self.example[at], self.weight[at] * np.repeat(by[open_], high - low), len(self.label))
        found = np.flatnonzero(part >= LEAST_COSINE - left - 1e-6)
        found = found[part[found] > 0]
        if not len(found):
            return found, np.empty(0)
        self.asked[term] = weight
        found = found[np.argsort(-part[found], kind="stable")]
        cosine = self._cosines(found[:BLOCK])
        if len(found) > BLOCK:  # of the others, only those that may still beat the nearest so far
            more = found[BLOCK:]
            more = more[part[more] + left >= np.partition(cosine, -NEAREST)[-NEAREST] - 1e-6]
            found, cosine = np.append(found[:BLOCK], more), np.append(cosine, self._cosines(more))
        self.asked[term] = 0
        best = np.lexsort((self.ids[found], -cosine))[:NEAREST]
        best = best[cosine[best] >= LEAST_COSINE]
        return found[best], cosine[best]

    def _cosines(self, found: np.ndarray) -> np.ndarray:
        """Exact cosines of some examples with the text whose weights are in ``asked``."""
        low, high = self.begin[found], self.begin[found + 1]
        at = ranges(low, high)
        return np.bincount(np.repeat(np.arange(len(found)), high - low), self.asked[self.term[at]] * self.of_term[at], len(found)).round(6)

    def judge(self, text: pa.Array) -> list[dict]:
        row, term, unknown = self.known.of(text)
        weight = self.known.weights(row, term, unknown)
        out = [{"score": self.base, "evidence": []}] * len(text)
        for one, begin, n in zip(*np.unique(row, return_index=True, return_counts=True)):
            same = blake2b(term[begin:begin + n].tobytes() + bytes(unknown[one:one + 1]), digest_size=16).digest()
            if same not in self.seen:
                if len(self.seen) == REMEMBERED:
                    self.seen.clear()
                held, cosine = self.nearest(term[begin:begin + n], weight[begin:begin + n])
                vote = cosine ** 2
                self.seen[same] = {"score": float((vote @ self.label[held] + self.base) / (vote.sum() + 1)), "evidence": self.ids[held[:3]].tolist()}
            out[one] = self.seen[same]
        return out


def build_index(sample: DataFrame) -> Index:
    """Weigh the terms and index the labelled ``sample`` (doc_id, text, label); each different text counts once."""
    sample = sample.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("label").cast("int"))
    sample = sample.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id")).persist()

    def tallied(batches):
        tally = {name: W.Tally() for name in ("clean", "toxic", "word")}

        def rows(name):
            keys, n = tally[name].drain()
            columns = [keys.view(np.int64), n * (name == "toxic"), n * (name != "word"), n * (name == "word")]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "toxic", "n", "words"])

        for batch in batches:
            label = batch.column(1).to_numpy()
            for a, b in W.parts(batch.column(0)):
                keys, owner, n_words = terms(batch.column(0)[a:b])
                if tally["word"].add(repeated(keys[:n_words], owner[:n_words], 1)[0]):
                    yield rows("word")
                keys, owner = repeated(keys, owner)
                toxic = label[a:b][owner] == 1
                for name, chosen in (("clean", ~toxic), ("toxic", toxic)):
                    if tally[name].add(keys[chosen]):
                        yield rows(name)
        yield from map(rows, tally)

    of = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    bad, every = of.get(1, 0), sum(of.values())
    counts = (sample.select("text", "label").mapInArrow(tallied, "key long, toxic long, n long, words long").groupBy("key")
              .agg(F.sum("toxic").cast("double").alias("toxic"), F.sum("n").cast("double").alias("n"), F.sum("words").cast("double").alias("words")))
    part = lambda k, n: f"if({k} > 0, {k} * ln({k} / ({n})), 0D)"
    ratio = f"2 * ({part('toxic', f'n * {bad}D / {max(every, 1)}')} + {part('(n - toxic)', f'n * {every - bad}D / {max(every, 1)}')})"
    leans = F.expr(f"n >= {LEAST_EXAMPLES} and toxic * {every} > 2D * n * {bad} and {ratio} >= {LEAST_RATIO}")
    chosen = counts.select("key", "n", "words", leans.alias("leans")).where("leans or words > 0").toArrow()  # bounded by the sample
    key, n, words, leans = (chosen[c].to_numpy() for c in ("key", "n", "words", "leans"))
    order = np.argsort(key.view(np.uint64))
    keys, n, words, leans = key.view(np.uint64)[order], n[order], words[order], leans[order].astype(bool)
    idf = np.concatenate([np.log(1 + every / n[leans]), EVERYDAY * np.log(1 + every / words[words > 0])])
    known = Terms(keys[leans], keys[words > 0], idf, EVERYDAY * np.log(1 + every))
    held = sample.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf("array<int>")
    def found(text: pa.Array) -> pa.Array:
        out = []
        for a, b in W.parts(text):
            owner, term, _ = held.value.of(text[a:b])
            out += np.split(term.astype(np.int32), np.searchsorted(owner, np.arange(1, b - a)))
        return pa.array(out, pa.list_(pa.int32()))

    rows = sample.select("doc_id", "label", found("text").alias("terms")).toArrow().combine_chunks()
    sample.unpersist()
    ids, label = rows["doc_id"].to_numpy(), rows["label"].to_numpy().astype(float)
    size, term = pc.list_value_length(rows["terms"]).to_numpy().astype(np.int64), pc.list_flatten(rows["terms"]).to_numpy()
    end = np.cumsum(size)
    main = np.where(size > 0, np.append(term, -1)[end - size], -1)
    order = np.lexsort((ids, main))  # alike examples share blocks
    return Index(known, np.concatenate([[0], np.cumsum(size[order])]), term[ranges((end - size)[order], end[order])], label[order], ids[order])


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, held_out, score (chance of being toxic), predicted and evidence (nearest examples) for each document."""
    index = docs.sparkSession.sparkContext.broadcast(build_index(training_texts(docs, labels, "toxic", sample)))

    @F.arrow_udf("score double, evidence array<long>")
    def judge(text: pa.Array) -> pa.Array:
        return pa.array([x for a, b in W.parts(text) for x in index.value.judge(text[a:b])], pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64()))]))

    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), judge(F.col("text").cast("string")).alias("found"))
            .selectExpr("doc_id", "held_out", "found.score score", f"if(found.score >= {TOXIC}, 1, 0) predicted", "found.evidence evidence"))
