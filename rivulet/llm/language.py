"""Language identification with a character language model for each language.

Letters are lower-cased and anything between them counts as one gap. Trigrams of every
labelled text are counted per language and smoothed by interpolated Kneser-Ney, which backs
off to how many contexts a letter follows, not how often. A model is a few sorted arrays of
n-gram codes with their probabilities. A text gets the language that needs the fewest bits per
letter; texts that even the best model finds far less likely than its own training texts are
marked as rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.workspace import Workspace

#: Letters fold into 7 bits, so a model has at most 2**21 trigrams, whatever the corpus.
BITS = 7
TRIGRAMS = 1 << 3 * BITS
#: Languages whose counts a task holds at a time.
HELD_LANGUAGES = 16
BLOCK_CHARS = 1 << 20
UNDECIDED = "und"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Code of every character: ASCII letters keep theirs, others share 1 to 96, non-letters are 0."""
    code = np.arange(0x110000)
    letter = np.array([chr(c).isalpha() for c in range(0x110000)])
    return np.where(letter, np.where(code < 128, code, 1 + code % 96), 0).astype(np.uint32)


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes of all texts, one for each letter and gap, and the number of codes before
    each text."""
    lower = [(t or "").lower() for t in texts]
    chars = np.frombuffer((" " + " ".join(lower) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    code = letter_codes()[chars]
    keep = code > 0
    keep[1:] |= code[:-1] > 0
    keep[0] = True
    edges = np.cumsum([0, *(len(t) + 1 for t in lower)])
    before = np.cumsum(keep)[edges] - 1
    code = code[keep]
    # What comes before a gap says nothing about the word after it.
    first = np.where(code[:-1] > 0, np.concatenate((np.zeros(1, np.uint32), code[:-2])), np.uint32(0))
    return (first << np.uint32(2 * BITS) | code[:-1] << np.uint32(BITS) | code[1:]).astype(np.int64), before


def text_blocks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row of each block of texts, with their trigrams."""
    texts = batch.column(column).to_pylist()
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= BLOCK_CHARS or i == len(texts) - 1:
            yield first, i + 1, *trigrams(texts[first:i + 1])
            first, size = i + 1, 0


def count_trigrams(labelled: DataFrame) -> DataFrame:
    """``lang``, ``code``, ``n`` over all texts of ``labelled`` (``lang``, ``text``)."""

    def rows(lang: str, counts: np.ndarray) -> pa.RecordBatch:
        code = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(code)), pa.array(code), pa.array(counts[code])],
                                          names=["lang", "code", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(TRIGRAMS, np.int64))
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, last, codes, before in text_blocks(batch, "text"):
                own = np.repeat(langs[first:last], np.diff(before))
                for lang in set(langs[first:last]):
                    held[lang] += np.bincount(codes[:len(own)][own == lang], minlength=TRIGRAMS)
                    if len(held) > HELD_LANGUAGES:
                        yield from (rows(*x) for x in held.items())
                        held.clear()
        yield from (rows(*x) for x in held.items())

    return (labelled.select("lang", "text").mapInArrow(count, "lang string, code long, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")))


class KneserNey:
    """Interpolated Kneser-Ney trigram model over letter codes, in sorted arrays."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order].astype(float)
        mask = (1 << 2 * BITS) - 1
        # Bigrams and letters count by the different letters found before them.
        self.pairs, before_pair = np.unique(codes & mask, return_counts=True)
        self.letters, before_letter = np.unique(self.pairs & (1 << BITS) - 1, return_counts=True)
        self.floor = 0.1 / (before_letter.sum() + 0.1 * (1 << BITS))
        self.letter_p = (before_letter + 0.1) / (before_letter.sum() + 0.1 * (1 << BITS))
        self.pair_heads, self.pair_back, self.pair_p = self._level(
            self.pairs, before_pair.astype(float), self._letter(self.pairs & (1 << BITS) - 1))
        self.trigrams = codes
        self.heads, self.back, self.p = self._level(codes, counts, self._pair(codes & mask))
        #: Mean and variance of the bits that a single letter of the training texts costs.
        self.mean = np.average(self.bits(codes), weights=counts)
        self.variance = np.average((self.bits(codes) - self.mean) ** 2, weights=counts)

    @staticmethod
    def _level(codes: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        heads, of, followers = np.unique(codes >> BITS, return_inverse=True, return_counts=True)
        total = np.bincount(of, counts)
        back = discount * followers / total
        return heads, back, (counts - discount) / total[of] + back[of] * lower

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], missing)

    def _letter(self, code: np.ndarray) -> np.ndarray:
        return self._find(self.letters, self.letter_p, code, self.floor)

    def _pair(self, code: np.ndarray) -> np.ndarray:
        back = self._find(self.pair_heads, self.pair_back, code >> BITS, 1.0)
        return self._find(self.pairs, self.pair_p, code, back * self._letter(code & (1 << BITS) - 1))

    def bits(self, code: np.ndarray) -> np.ndarray:
        """Bits that each trigram's last letter costs after the two before it."""
        lower = self._pair(code & (1 << 2 * BITS) - 1)
        back = self._find(self.heads, self.back, code >> BITS, 1.0)
        return -np.log2(self._find(self.trigrams, self.p, code, back * lower))


def train(labelled: DataFrame) -> dict[str, KneserNey]:
    """A model for each language, from the counts of all labelled texts (a bounded table)."""
    counts = count_trigrams(labelled).toPandas()
    return {lang: KneserNey(own["code"].to_numpy(), own["n"].to_numpy()) for lang, own in counts.groupby("lang")}


def measure(texts: DataFrame, models: dict[str, KneserNey]) -> DataFrame:
    """Add ``lang_pred``, ``letters``, ``bits`` (per letter, under the best model) and ``score`` to
    ``texts``, whose last column is the text and is left out."""
    names = sorted(models)
    shared = texts.sparkSession.sparkContext.broadcast([models[n] for n in names])
    carried = texts.schema.fields[:-1]
    out = [*(f.name for f in carried), "lang_pred", "letters", "bits", "score"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.zeros(TRIGRAMS, np.int32)
        for batch in batches:
            for first, last, codes, before in text_blocks(batch, batch.schema.names[-1]):
                present = np.flatnonzero(np.bincount(codes, minlength=TRIGRAMS))
                place[present] = np.arange(len(present))
                at = place[codes]
                sums = [np.concatenate(([0.0], np.cumsum(m.bits(present)[at])))[before] for m in shared.value]
                n = np.diff(before)
                letters = np.diff(np.concatenate(([0], np.cumsum(codes & (1 << BITS) - 1 > 0)))[before])
                known = (letters > 0) & bool(names)
                bits = np.diff(np.array(sums) if names else np.zeros((1, len(before)))) / np.maximum(n, 1)
                best = bits.argmin(0)
                least = bits.min(0)
                share = 1 / np.exp2(least - bits).sum(0)
                rows = slice(first, last)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i)[rows] for i in range(len(carried))),
                     pa.array([names[b] if k else UNDECIDED for b, k in zip(best, known)]), pa.array(letters),
                     pa.array(np.where(known, least, 0.0)), pa.array(np.where(known, share, 0.0))],
                    names=out)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in carried),
                        "lang_pred string, letters long, bits double, score double"])
    return texts.mapInArrow(rate, schema)


def identify_languages(documents: DataFrame, train_on: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", tolerance: float = 12.0, least_letters: int = 150) -> DataFrame:
    """Predict the language of every text from models of the rows that ``train_on`` selects.

    Returns ``doc_id``, ``version`` (hash of the text), ``trained`` (selected by ``train_on``),
    ``lang_pred``, ``score`` (0 to 1: the best model's share), ``bits`` (per letter) and
    ``rejected``, one row per input row. Null texts and texts without letters are ``und`` with score
    0 and rejected, as is everything if no row has a label. Other texts are rejected if their bits
    per letter exceed the mean of their language's training texts by ``tolerance`` standard
    deviations. These are measured on texts of at least ``least_letters`` letters; a shorter text's
    average varies more, so its limit is wider by the variance of single letters over their number.
    Training rows without a language are not used. Other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "language")
    trained = F.coalesce(train_on, F.lit(False))
    labelled = documents.where(trained & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    texts = documents.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("version"),
                             trained.alias("trained"), F.col(text_col).alias("text"))
    models = train(labelled)
    rated = work.stored(measure(texts, models), "rated")
    usual = {u.lang_pred: (u["mean"], u.sd) for u in rated.where(
        (F.col("trained")) & (F.col("letters") >= least_letters)).groupBy("lang_pred").agg(
        F.avg("bits").alias("mean"), F.coalesce(F.stddev("bits"), F.lit(0.0)).alias("sd")).collect()}
    missing = F.greatest(F.lit(0.0), 1 / F.greatest("letters", F.lit(1)) - 1 / least_letters)
    limit = F.lit(None).cast("double")
    for lang, model in models.items():
        mean, sd = usual.get(lang, (float(model.mean), 0.0))
        spread = F.sqrt(max(sd, 0.05) ** 2 + float(model.variance) * missing)
        limit = F.when(F.col("lang_pred") == lang, mean + tolerance * spread).otherwise(limit)
    odd = F.col("bits") > limit
    return rated.select("doc_id", "version", "trained", "lang_pred", "score", "bits",
                        ((F.col("lang_pred") == UNDECIDED) | F.coalesce(odd, F.lit(False))).alias("rejected"))


def four_fifths(id_col: str = "doc_id") -> Column:
    """Selects the rows to learn from; every fifth id by checksum is held out."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 != 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    found = identify_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"), four_fifths())
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "lang_pred", "score", "bits", "rejected")
