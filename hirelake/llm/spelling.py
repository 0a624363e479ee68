"""Spelling variants of a corpus's words, found with k-d trees over letter counts.

Inserting, deleting or replacing one letter changes a word's letter counts by two in
all at most (L1 distance): one letter more, one fewer, or both. So the words near a
given one lie in a small box of the space of letter counts. For each pair of lengths
that one edit can connect, a k-d tree over the words of one length is searched with
the words of the other, boxes out of reach are skipped, and what is left is compared
letter by letter.

The top of each length's tree is built on a sample of bounded size and only decides
which words meet in one task: every word belongs to one part, and is sent as a question
to each part that one edit can reach. Answers are counts and the best partner of
each word, never pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import materialize

#: Runs of letters: a-z and those of Latin-1, so that every letter is one byte in that encoding.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A word's usual form is at least this many times as common.
MIN_RATIO = 5

#: Words that one part of a length's tree holds, about.
PART_WORDS = 20_000
#: Words of each length, about, that the top of its tree is built on.
SAMPLE_WORDS = 4_000
#: Words in a leaf that are compared one by one.
LEAF_WORDS = 32
#: Pairs compared at once, to bound memory.
BLOCK_PAIRS = 1 << 21
#: Characters of text searched at once.
PIECE_CHARS = 1 << 20
#: Different words counted in a task before they are handed on.
HELD_WORDS = 1_000_000

_RUN = re.compile(f"[{LETTERS}]+")
_GAP = re.compile(f"[^{LETTERS}]")

# Letters' places in a vector of counts: a-z, then the letters from U+00C0 on.
_PLACES = np.zeros(256, np.uint8)
_PLACES[97:123] = np.arange(26)
_PLACES[192:] = np.arange(26, 90)


def pieces(text: str) -> Iterator[str]:
    """``text`` in parts of about PIECE_CHARS, cut between words only."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + PIECE_CHARS)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and everything else unchanged."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _counted(min_letters: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})
        for batch in batches:
            for value in batch.column("text"):
                for piece in pieces(value.as_py() or ""):
                    counts.update(w for w in _RUN.findall(lower_ascii(piece)) if len(w) >= min_letters)
                if len(counts) > HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()
    return count


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in the texts of ``docs``; a null text has no words."""
    return docs.select("text").mapInArrow(_counted(min_letters), "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count)


class LetterTree:
    """A k-d tree over vectors of letter counts; every leaf is a box that holds about ``leaf_size`` of them."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        #: Inner nodes (letter, most, left, right): left has at most ``most`` of the letter. Leaves: row numbers.
        self.nodes: list = [None]
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            self.nodes[node] = rows
            if len(rows) <= leaf_size:
                continue
            inside = points[rows]
            shares = np.stack([(inside > most).mean(axis=0) for most in range(3)])
            most, letter = np.unravel_index(np.argmin(np.abs(shares - 0.5)), shares.shape)
            above = inside[:, letter] > most
            if above.all() or not above.any():
                continue
            self.nodes[node] = (int(letter), int(most), len(self.nodes), len(self.nodes) + 1)
            todo += [(len(self.nodes), rows[~above]), (len(self.nodes) + 1, rows[above])]
            self.nodes += [None, None]

    def reach(self, vectors: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the ``vectors`` (by row) that get into its box with ``more`` letters added and ``fewer`` taken away."""
        none = np.zeros(len(vectors), np.int32)
        todo = [(0, np.arange(len(vectors)), none, none, {}, {})]
        while todo:
            node, rows, added, taken, low, high = todo.pop()
            if not len(rows):
                continue
            if isinstance(self.nodes[node], np.ndarray):
                yield node, rows
                continue
            letter, most, left, right = self.nodes[node]
            has = vectors[rows, letter].astype(np.int32)
            known = np.maximum(has - high[letter], 0) if letter in high else 0
            now = taken + np.maximum(has - most, 0) - known
            use = now <= fewer
            todo.append((left, rows[use], added[use], now[use], low, high | {letter: most}))
            known = np.maximum(low[letter] - has, 0) if letter in low else 0
            now = added + np.maximum(most + 1 - has, 0) - known
            use = now <= more
            todo.append((right, rows[use], now[use], taken[use], low | {letter: most + 1}, high))


def letters_of(words: list[str]) -> np.ndarray:
    """Words of one length as rows of bytes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row of ``letters``."""
    counts = np.zeros((len(letters), 90), np.int8 if letters.shape[1] < 128 else np.int32)
    rows = np.arange(len(letters))
    for column in _PLACES[letters].T:
        counts[rows, column] += 1
    return counts


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words of ``a`` and of ``b`` (all of one length) differ in exactly one letter."""
    differ = np.zeros((len(a), len(b)), np.uint8 if a.shape[1] < 256 else np.int32)
    for i in range(a.shape[1]):
        differ += a[:, i, None] != b[None, :, i]
    return differ == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which words of ``long`` are one of ``short`` with one letter more."""
    length = short.shape[1]
    shared = np.zeros((len(short), len(long)), np.int32)
    for behind in (0, 1):  # from the front, then from the back
        same = np.ones(shared.shape, bool)
        for i in (range(length - 1, -1, -1) if behind else range(length)):
            same &= short[:, i, None] == long[None, :, i + behind]
            shared += same
    return shared >= length


def _reachable(length: int, target: int) -> tuple[int, int]:
    """Letters that one edit adds and takes away on the way from ``length`` letters to ``target``."""
    return int(target >= length), int(target <= length)


_DEALT = "length int, part int, own boolean, word string, n long"


def _deal(trees: dict[int, LetterTree]):
    """Every word in its own part, and as a question in each other part that one edit can reach."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                vectors = letter_counts(letters_of([words[i] for i in rows]))
                home = np.zeros(len(rows), np.int64)
                for part, at in trees[length].reach(vectors, 0, 0):
                    home[at] = part
                for target in (length - 1, length, length + 1):
                    for part, at in trees[target].reach(vectors, *_reachable(length, target)) if target in trees else ():
                        chosen = batch.take(pa.array(rows[at]))
                        yield pa.record_batch({
                            "length": np.full(len(at), target, np.int32), "part": np.full(len(at), part, np.int32),
                            "own": pa.array((home[at] == part) & (target == length)),
                            "word": chosen.column("word"), "n": chosen.column("n")})
    return deal


_NEAR = "word string, n_near long, form string, form_n long"


def _near(part: pa.Table) -> pa.Table:
    """Each word's number of near words in this part, and the most common of them."""
    words, counts = part.column("word").to_pylist(), part.column("n").to_numpy()
    own = np.flatnonzero(part.column("own").to_numpy())
    asked, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if len(own):
        own = own[np.argsort(np.array([words[i].encode("latin-1") for i in own]), kind="stable")]
        targets = letters_of([words[i] for i in own])
        tree = LetterTree(letter_counts(targets), LEAF_WORDS)
        length = targets.shape[1]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for size in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == size)
            letters = letters_of([words[i] for i in rows])
            for leaf, at in tree.reach(letter_counts(letters), *_reachable(size, length)):
                held = tree.nodes[leaf]
                step = max(1, BLOCK_PAIRS // len(held))
                for start in range(0, len(at), step):
                    some = at[start : start + step]
                    if size == length:
                        near = one_replaced(letters[some], targets[held])
                    elif size < length:
                        near = one_inserted(letters[some], targets[held])
                    else:
                        near = one_inserted(targets[held], letters[some]).T
                    i, j = np.nonzero(near)
                    asked.append(rows[some[i]])
                    found.append(held[j])
    asked, found = np.concatenate(asked), np.concatenate(found)
    # The most common partner of each word comes first, then the one first in the order of code points.
    order = np.lexsort((found, -counts[own[found]] if len(own) else found, asked))
    asked, found = asked[order], found[order]
    word, first, n_near = np.unique(asked, return_index=True, return_counts=True)
    best = own[found[first]]
    return pa.table({"word": pa.array([words[i] for i in word], pa.string()), "n_near": n_near.astype(np.int64),
                     "form": pa.array([words[i] for i in best], pa.string()), "form_n": counts[best]})


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Each of ``words`` (word, n; no word twice) that has near words, with their number and the most common one."""
    length = F.length("word")
    sizes = {r[0]: r[1] for r in words.groupBy(length).count().collect()}  # one row a length
    share = F.create_map(*[F.lit(x) for size, n in sizes.items() for x in (size, -(-n // SAMPLE_WORDS))]) if sizes else F.lit(1)
    sampled = words.where(F.pmod(F.xxhash64("word"), share[length]) == 0) if sizes else words
    sample: dict[int, list[str]] = {size: [] for size in sizes}
    for row in sampled.select("word").collect():
        sample[len(row.word)].append(row.word)
    trees = {size: LetterTree(letter_counts(np.frombuffer("".join(some).encode("latin-1"), np.uint8).reshape(-1, size)),
                              max(1, len(some) * part_words // sizes[size])) for size, some in sample.items()}
    dealt = words.select("word", "n").mapInArrow(_deal(trees), _DEALT)
    partial = dealt.groupBy("length", "part").applyInArrow(_near, _NEAR)
    return partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(
        F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of each word of ``forms`` (word, form): steps double in each round, and a word's form is always more common."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      min_ratio: int = MIN_RATIO) -> DataFrame:
    """Every word of the texts of ``docs`` with its usual form, if it is a variant.

    Words are runs of letters of Latin-1 with A-Z in lower case, of ``min_letters`` letters and ``min_count``
    occurrences at least. Two words are near if one inserted, deleted or replaced letter makes them equal. Returns
    word, form (the most common near word, the first in code-point order among equals, if it is ``min_ratio`` times as
    common; else null), root (the last form on the way from form to form; the word itself without one), n,
    n_near (near words) and form_n (the form's n). Null and empty texts have no words; repeated rows count each time;
    other columns don't matter. An empty table gives an empty table.
    """
    words = materialize(word_counts(docs, min_letters, min_count), "words")
    known = materialize(words.join(near_words(words), "word", "left"), "near-words")
    usual = F.col("form_n") >= min_ratio * F.col("n")
    found = known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n"))
    roots = _roots(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
