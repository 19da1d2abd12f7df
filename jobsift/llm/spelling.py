"""Grouping spelling variants: words that one inserted, deleted or replaced character apart.

Two words that are one edit apart share their first half or their second half, so words are
only compared within groups that share a half. A group's other halves are sorted, and the rows of
the edit matrix are worked out once for each beginning that neighbours in the list have in
common. With at most one edit a row needs two cells, and a range of words is left as
soon as both exceed one edit. All words of a block go down the list together, character by
character.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.session import ship_by_value, stored

ship_by_value(__name__)

# Latin letters with and without accents.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_CHARS, LEAST_TIMES = 5, 3
# Halves of words that one task compares, and words that go down the list together.
BLOCK, TOGETHER = 50_000, 4096


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for each run of letters in ``docs`` (doc_id, text), with A-Z in lower case."""
    runs = docs.select("doc_id", F.explode_outer(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.where("word is not null").select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """``word, n`` for each word of ``LEAST_CHARS`` characters or more that occurs ``LEAST_TIMES`` or more."""
    counts = words.where(F.length("word") >= LEAST_CHARS).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= LEAST_TIMES)


def _halves(words: DataFrame) -> DataFrame:
    """``chars, half, rest, asks, word, n``: every word under its first and its second half.

    ``chars`` is the length of the shorter word of a pair. A word stands in the list for words
    of its own length, where it also asks for others, and for words that are one character
    shorter. The second half is read backwards.
    """
    size = F.length("word")
    listed = words.withColumn("chars", F.explode(F.array(size, size - 1))).where(F.col("chars") >= LEAST_CHARS)
    first = F.floor(F.col("chars") / 2).cast("int")

    def half(text: Column, length: Column, side: str) -> Column:
        return F.struct(
            F.concat(F.lit(side), F.substring(text, F.lit(1), length)).alias("half"),
            F.substring(text, length + 1, F.length(text)).alias("rest"),
        )

    sides = F.array(half(F.col("word"), first, ">"), half(F.reverse("word"), F.col("chars") - first, "<"))
    return listed.select("word", "n", "chars", (F.col("chars") == size).alias("asks"), F.inline(sides))


def _steps(rest: np.ndarray, group: np.ndarray, asks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (asking, found) of places in ``rest`` that are one edit apart and in one group.

    ``rest`` is sorted within each group and has no word twice there.
    """
    width = rest.dtype.itemsize // 4
    chars = np.append(rest.view(np.uint32).reshape(-1, width), np.zeros((len(rest), 1), np.uint32), axis=1)
    length = (chars != 0).sum(axis=1)
    shared = np.full(len(rest), -1)
    shared[1:] = np.where(group[1:] == group[:-1], (chars[1:] == chars[:-1]).argmin(axis=1), -1)
    # Ranges of the list that have their first characters in common, by the number of these.
    begins = [np.flatnonzero((shared < i) & (length >= i)) for i in range(width + 1)]
    ends = [np.append(np.flatnonzero(shared < i), len(rest)) for i in range(width + 1)]
    ends = [e[np.searchsorted(e, b, "right")] for b, e in zip(begins, ends)]
    own = np.searchsorted(begins[0], np.arange(len(rest)), "right") - 1
    asking = np.flatnonzero(asks)
    for at in range(0, len(asking), TOGETHER):
        word = asking[at : at + TOGETHER]
        node = own[word]
        # Edits so far: with as many characters of both words, and with one more of the listed word.
        even, ahead = np.zeros(len(word), np.uint8), np.full(len(word), 2, np.uint8)
        for i in range(width + 1):
            first = begins[i][node]
            edits = np.where(length[word] == i, even, np.where(length[word] + 1 == i, ahead, 2))
            hit = (length[first] == i) & (edits == 1)
            yield word[hit], first[hit]
            if i == width:
                break
            low = np.searchsorted(begins[i + 1], first)
            count = np.searchsorted(begins[i + 1], ends[i][node]) - low
            node = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            word, even, ahead = (np.repeat(x, count) for x in (word, even, ahead))
            char = chars[begins[i + 1][node], i]
            ahead = np.minimum(ahead + (char != chars[word, i - 1]), even + 1)
            even = even + (char != chars[word, i])
            going = np.minimum(even, ahead) <= 1
            node, word, even, ahead = node[going], word[going], even[going], ahead[going]


def _compare(block: pa.Table) -> pa.Table:
    found = [(np.empty(0, np.int64),) * 2]
    sizes = block["chars"].to_numpy()
    # Words of one length at a time, so that a long one doesn't widen the table of all others.
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        own = block.select(["half", "rest"]).take(pa.array(rows))
        group = own["half"].combine_chunks().dictionary_encode().indices.to_numpy()
        rest = np.array(own["rest"].to_pylist(), str)
        order = np.lexsort((rest, group))
        rows = rows[order]
        for one, two in _steps(rest[order], group[order], block["asks"].to_numpy()[rows]):
            longer = block["word"].take(pa.array(rows[two]))
            longer = pc.utf8_length(longer).to_numpy() > size
            found += [(rows[one], rows[two]), (rows[two[longer]], rows[one[longer]])]
    one, two = (pa.array(np.concatenate([f[i] for f in found])) for i in (0, 1))
    return pa.table({"word": block["word"].take(one), "near": block["word"].take(two), "near_n": block["n"].take(two)})


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for each two words of ``words`` (word, n) that are one edit apart, both ways."""
    halves = _halves(words)
    # There are at most rows / BLOCK such halves, so they can be sent to every task.
    frequent = halves.groupBy("chars", "half").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
    halves = halves.join(F.broadcast(frequent), ["chars", "half"], "left")
    # The list of a frequent half is copied, and each copy is asked by a part of the words.
    copies = F.ceil(F.coalesce("size", F.lit(1)) / BLOCK)
    halves = halves.withColumn("copies", copies).withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), copies - 1)))
    asks = F.col("asks") & (F.pmod(F.xxhash64("word"), F.col("copies")) == F.col("copy"))
    halves = halves.select("chars", F.concat("half", F.lit(" "), "copy").alias("half"), "rest", asks.alias("asks"), "word", "n")
    # A word stands in four lists.
    blocks = 4 * words.count() // BLOCK + 1
    dealt = halves.groupBy(F.pmod(F.xxhash64("chars", "half"), F.lit(blocks)).alias("block"))
    return dealt.applyInArrow(_compare, "word string, near string, near_n bigint").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each row of ``forms`` (word, form): the last word that forms lead to.

    Every turn doubles the number of forms that are followed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.select("word", "root").join(onward, "root", "left"), "roots")
        going = roots.where("next is not null").limit(1).count()
        roots = roots.select("word", F.coalesce("next", "root").alias("root"))
        if not going:
            return roots


def spelling_forms(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (word, n), each word once.

    ``n_near`` counts the words that are one edit apart. The most frequent of them (the first in
    code-point order of equals) is the word's ``form`` if it occurs at least twice as often,
    with ``form_n`` occurrences; without one both are NULL. ``root`` is where following the forms ends, the
    word itself if it has none. Words need ``LEAST_CHARS`` characters.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    has_form = -F.col("best.less") >= 2 * F.col("n")
    found = words.join(best, "word", "left").select(
        "word",
        F.when(has_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
