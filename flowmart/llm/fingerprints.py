"""Document fingerprints from the terms that are neither rare nor common.

The lexicon holds the terms whose inverse document frequency lies in a band.  It is
cut at random into ``SUBSETS`` subsets, and a fingerprint has one hash for each: that
of a text's sorted distinct terms in the subset.  A change to the text changes the
hashes of the subsets that it touches and leaves the others.

So that texts of every length have about a term in two subsets, longer texts use
lexicons thinned out at random, to a half, a quarter and so on.  A fingerprint holds
the hashes for the thinning that suits its text and for the next one, so texts of
somewhat different length can be compared too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmart.workspace import fresh_folder

#: Share of documents in which a term of the lexicon occurs, from and up to.
RARE, COMMON = 0.001, 0.05
SUBSETS = 64
#: Scripts written without blanks: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
#: A term is a single character of these scripts; elsewhere it is a run of letters and digits.
TERM = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]+|[{UNSPACED}]"
#: Up to this many terms the lexicon is sent to every task (about 50 MB); beyond it, it is joined by a shuffle.
SENT_TERMS = 1_000_000
#: Thinning of a text without terms of the lexicon: never next to that of any other text.
NO_TERMS = -9


def terms(text: Column) -> Column:
    """The distinct terms of a text in lower case; none if it is null."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM), F.lit(0)))


def lexicon(docs: DataFrame, rare: float = RARE, common: float = COMMON, text: str = "text") -> DataFrame:
    """``term``: hashes of the terms that at least ``rare`` and at most ``common`` of all documents hold.

    It has at most (distinct terms of an average text) / ``rare`` entries, however
    many documents there are.  It is written out, as it is used more than once.
    """
    path = fresh_folder(docs.sparkSession, "lexicon")
    many = docs.count()
    held = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy(F.xxhash64("term").alias("term")).count()
    held.where(F.col("count").between(rare * many, common * many)).select("term").write.parquet(path)
    return docs.sparkSession.read.schema("term long").parquet(path)


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is worked out once, not each time that a function inside ``body`` needs it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _subset_hashes(sorted_terms: Column, thinned: Column) -> Column:
    """A 15-bit hash of each subset's terms after halving the lexicon ``thinned`` times; 0 without terms."""
    subset = lambda t: F.shiftrightunsigned(t, 32).bitwiseAND(F.lit(SUBSETS - 1))
    # The hash of an empty list is the seed, 42.
    digest = lambda terms: F.xxhash64(terms).bitwiseXOR(F.lit(42)).bitwiseAND(F.lit(0x7FFF)).cast("short")
    hashes = lambda kept: F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: digest(F.filter(kept, lambda t: subset(t) == i)))
    kept = lambda step: F.filter(sorted_terms, lambda t: t.bitwiseAND(step) == 0)
    return _let(_let(F.pow(F.lit(2.0), thinned).cast("long") - 1, kept), hashes)


def fingerprints(docs: DataFrame, lexicon: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a ``fingerprint`` (a struct, see ``written`` and ``likeness``) in place of the text.

    Texts with the same terms have the same fingerprint.  A text without terms of the
    lexicon is told by the hash of all its terms; a null text is an empty one.  Rows
    are kept as often as they occur, null ids too; a column named ``fingerprint`` is
    replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "fingerprint")]
    rows = docs.select(F.col(id).alias("id"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), terms(F.col(text)).alias("terms"))
    # Each row is told by the empty term, which carries its columns and which no lexicon leaves out.
    # The hash of all terms has a step of its own; beside the explode it would be worked out for each term.
    rows = rows.withColumn("whole", F.xxhash64(F.array_sort("terms")))
    words = rows.select("id", "row", "whole", F.explode(F.array_append("terms", F.lit(""))).alias("word"))
    words = words.select("id", "whole", F.when(F.col("word") == "", F.col("row")).alias("row"), F.xxhash64("word").alias("term"))
    known = lexicon.select("term", F.col("term").alias("held"))
    known = known.unionByName(docs.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("term"), F.lit(None).cast("long").alias("held")))
    known = F.broadcast(known) if lexicon.count() <= SENT_TERMS else known
    texts = words.join(known, "term").groupBy("id", "whole").agg(F.array_sort(F.collect_set("held")).alias("terms"), F.collect_list("row").alias("rows"))
    size = F.size("terms")
    thinned = F.when(size == 0, NO_TERMS).otherwise(F.greatest(F.ceil(F.log2(size * 2 / SUBSETS)), F.lit(0))).cast("int")
    alone = F.array(*[F.shiftrightunsigned("whole", bits).bitwiseAND(F.lit(0x7FFF)).cast("short") for bits in (0, 15, 30, 45)])
    hashes = lambda more: F.when(F.col("thinned") == NO_TERMS, alone).otherwise(_subset_hashes(F.col("terms"), F.col("thinned") + more))
    fingerprint = F.struct("thinned", hashes(0).alias("hashes"), hashes(1).alias("sparser")).alias("fingerprint")
    return texts.withColumn("thinned", thinned).select("rows", fingerprint).select(F.explode("rows").alias("row"), "fingerprint").select("row.*", "fingerprint")


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes among subsets with terms of either text.

    It comes close to the Jaccard index of the two sets of terms, from below.  Texts
    whose numbers of terms differ by more than a factor of four have likeness 0.
    """
    def share(x: Column, y: Column) -> Column:
        pairs = F.filter(F.arrays_zip(x.alias("x"), y.alias("y")), lambda p: (p["x"] != 0) | (p["y"] != 0))
        alike = F.filter(pairs, lambda p: p["x"] == p["y"])
        return F.when(x == y, 1.0).otherwise(F.coalesce(F.try_divide(F.size(alike).cast("double"), F.size(pairs)), F.lit(0.0)))

    apart = a["thinned"] - b["thinned"]
    return (F.when(apart == 0, share(a["hashes"], b["hashes"])).when(apart == 1, share(a["hashes"], b["sparser"]))
            .when(apart == -1, share(a["sparser"], b["hashes"])).otherwise(0.0))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: its thinning, then its hashes in hexadecimal digits."""
    digits = lambda x: F.lower(F.lpad(F.hex(x), 4, "0"))
    hashes = F.concat(fingerprint["hashes"], fingerprint["sparser"])
    return F.concat_ws(":", fingerprint["thinned"].cast("string"), F.array_join(F.transform(hashes, digits), ""))
