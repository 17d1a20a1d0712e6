"""Quality rules: plain counts per document, then how far its letters and words stray from its language.

The verdict compares two histograms of a document with those of its language: its
character classes and its common words.  Which words are common, and both
reference histograms, come from the documents of each language themselves, so
any language and script will do.  How far a document may stray, by Jensen-Shannon
distance, comes from the distances of all documents of similar length, because
short texts stray further.  References and limits are then taken once more
without the documents that went, so that junk does not blur them.  Documents too
short for a histogram are kept, as are those of a language with few documents or
of none.

Everything is built from DataFrame functions.  Texts are read twice, for the
common words and for the counts of every document; references and verdicts come
from the small table of counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlog.llm.common import free_name
from viewlog.sources.state import materialize
from viewlog.sources.tables import read_table

#: Common words of a language: so many that most of its documents have, of this many letters at most.
COMMON_WORDS, COMMON_LENGTH = 8, 5
#: Languages with fewer documents that pass the plain rules have no reference.
MIN_DOCUMENTS = 30
#: Small and caseless letters of any script, and the character classes after them; the last bin holds all other characters.
LETTERS = r"[a-z\p{Ll}\p{Lo}]+"
CLASS_BINS = (r"\p{Lu}+", r"[0-9]+", r"[\x20\x09-\x0D]+", r"[.,;:!?]+", r"[#*$%&|<>]+")
SPACE_BIN, SYMBOL_BIN = 3, 5

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Texts with fewer words have no telling histogram and are kept.
MIN_HISTOGRAM_WORDS = 40
#: A document goes if it strays further than the upper quartile of its length by this many interquartile ranges.
FAR_OUT = 3
#: Fewest different distances that set a limit; rarer lengths share one with their neighbours.
MIN_DISTANCES = 50


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _count(words: Column, word: Column) -> Column:
    return F.size(F.filter(words, lambda w: w == word))


def repeated_words(words: Column) -> Column:
    """Words that stand in a run of ``WINDOW`` words found twice or more in the array, the first included."""

    def doubled(length: int):
        """From the hashes of all runs of ``length`` words to those of runs twice as long."""
        return lambda hashes: F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - length, F.lit(0))), lambda h, i: F.xxhash64(h, F.get(hashes, i + length))
        )

    runs, length = F.transform(words, lambda w: F.xxhash64(w)), 1
    while length < WINDOW:
        runs, length = _let(runs, doubled(length)), 2 * length

    def covered(hashes: Column) -> Column:
        """Length of the union of the repeated runs, from their sorted starts."""
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(p: Column) -> Column:
            return F.sort_array(
                F.transform(
                    F.filter(p, lambda x, k: (x.h == F.get(p, k - 1).h) | (x.h == F.get(p, k + 1).h)),
                    lambda x: x.i,
                )
            )

        def union(s: Column) -> Column:
            steps = F.transform(s, lambda at, k: F.least(F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return _let(_let(placed, starts), union)

    return _let(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)).cast("long")


def _words(text: Column) -> Column:
    """What white space separates in ``text``."""
    return F.filter(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), lambda w: w != "")


def common_words(df: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``(language, words)``: the short words that the most documents of each language have, most frequent first."""
    short = F.array_distinct(F.filter(_words(F.col(text)), lambda w: F.length(w) <= COMMON_LENGTH))
    held = df.where(F.col(language).isNotNull()).select(F.col(language).alias("language"), F.explode(short).alias("word")).groupBy("language", "word").count()
    placed = held.withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy(F.desc("count"), "word")))
    listed = placed.where(F.col("place") <= COMMON_WORDS).groupBy("language")
    return listed.agg(F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("words"))


def measure(df: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``df`` with the plain counts and the two histograms of every whole text in place of ``text``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``classes`` and ``common`` (arrays of
    counts); same-named columns are replaced.  A null text counts as empty.
    ``common`` starts with the words that are not common; it is null without a ``language``.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "classes", "common")
    body = F.coalesce(F.col(text), F.lit(""))
    word_column, rest_column, common_column, key = (free_name(df, name) for name in ("_words", "_rest", "_common", "_language"))
    words, rest, n_words = F.col(word_column), F.col(rest_column), F.size(word_column).cast("long")
    lines = F.filter(F.split(body, "\n"), lambda line: F.regexp_replace(line, r"[\x20\x09-\x0D]+", "") != "")
    listed = materialize(common_words(df, text, language), "common-words").select(F.col("language").alias(key), F.col("words").alias(common_column))
    others = [F.col(f"`{c}`") for c in df.columns if c != text and c.lower() not in names]
    return (
        df.join(listed, F.col(language) == F.col(key), "left")
        .withColumns({word_column: _words(body), rest_column: F.regexp_replace(body, LETTERS, "")})
        .select(
            *others,
            n_words.alias("n_words"),
            _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            F.when(n_words > WINDOW, repeated_words(words)).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
            F.array(F.length(body), *[F.length(rest) - F.length(F.regexp_replace(rest, bin, "")) for bin in CLASS_BINS], F.length(rest)).alias("classes"),
            _let(
                F.filter(words, lambda w: F.array_contains(common_column, w)),
                lambda found: F.concat(F.array(F.size(words) - F.size(found)), F.transform(common_column, lambda word: _count(found, word))),
            ).alias("common"),
        )
        .withColumns(
            {
                "word_chars": (F.col("classes")[0] - F.col("classes")[SPACE_BIN]).cast("long"),
                "n_symbols": F.col("classes")[SYMBOL_BIN].cast("long"),
                "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
                # From (all, bins, rest): letters, the bins, and what no bin holds.
                "classes": F.array(
                    F.col("classes")[0] - F.col("classes")[len(CLASS_BINS) + 1],
                    *[F.col("classes")[i + 1] for i in range(len(CLASS_BINS))],
                    F.col("classes")[len(CLASS_BINS) + 1] - sum((F.col("classes")[i + 1] for i in range(len(CLASS_BINS))), F.lit(0)),
                ),
            }
        )
    )


def references(measured: DataFrame, language: str = "lang") -> DataFrame:
    """``(language, class_shares, word_shares)`` of each language with enough documents that pass the plain rules."""

    def shares(name: str, bins: int) -> Column:
        sums = [F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0)) for i in range(bins)]
        return F.array(*[F.try_divide(n, sum(sums, F.lit(0))) for n in sums])

    good = measured.where(~F.col("base_failed") & F.col("common").isNotNull()).groupBy(F.col(language).alias("language"))
    found = good.agg(F.count("*").alias("n"), shares("classes", len(CLASS_BINS) + 2).alias("class_shares"), shares("common", COMMON_WORDS + 1).alias("word_shares"))
    return materialize(found.where(F.col("n") >= MIN_DOCUMENTS).drop("n"), "language-references")


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between an array of counts and reference shares; bins missing at the end are 0."""

    def half(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0) / 2

    total = F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    shares = _let(total, lambda n: F.transform(counts, lambda c: c / n))
    terms = F.zip_with(shares, reference, lambda p, q: _let(F.coalesce(p, F.lit(0.0)), lambda p: half(p, q) + half(q, p)))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def limits(strayed: DataFrame) -> list[tuple[int, float]]:
    """``(length, limit)``, shortest first: the largest ``distance`` kept from each length (log2 of the words) to the next.

    Equal distances of one length count once, so that a text with many copies does not set the limit.
    """
    each = strayed.where(~F.col("base_failed") & F.col("distance").isNotNull())
    each = each.select(F.floor(F.log2("n_words")).cast("int").alias("length"), "distance").distinct()
    starts, held = [0], 0
    for length, count in each.groupBy("length").count().orderBy("length").collect():  # at most 31 rows
        if held >= MIN_DISTANCES:
            starts.append(length)
            held = 0
        held += count
    if held < MIN_DISTANCES and len(starts) > 1:
        starts.pop()
    start = F.array_max(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col("length")))
    quartiles = each.groupBy(start.alias("start")).agg(F.percentile_approx("distance", [0.25, 0.75]).alias("q"))
    return sorted((row["start"], row["q"][1] + FAR_OUT * (row["q"][1] - row["q"][0])) for row in quartiles.collect())


def judge(measured: DataFrame, known: DataFrame, language: str = "lang") -> DataFrame:
    """``measured`` with ``distance``, ``strangeness`` and ``kept``.

    ``distance`` adds up how far character classes and common words stray from
    those of its language in ``known``; ``strangeness`` is its share of the limit
    for the text's length: above 1 the document goes.  Both are null, and the
    document stays, if the text is too short for histograms or its language has
    no reference.
    Documents that fail the plain rules go in any case.
    """
    key, classes, common = (free_name(measured, name) for name in ("_language", "_class_shares", "_word_shares"))
    held = measured.join(known.toDF(key, classes, common), F.col(language) == F.col(key), "left")
    distance = divergence(F.col("classes"), F.col(classes)) + divergence(F.col("common"), F.col(common))
    held = held.withColumn("distance", F.when((F.col("n_words") >= MIN_HISTOGRAM_WORDS) & F.col(key).isNotNull(), distance))
    strayed = materialize(held.drop(key, classes, common), "quality-distances")
    limit = F.lit(None).cast("double")
    for length, most in limits(strayed):
        limit = F.when(F.col("n_words") >= 2**length, most).otherwise(limit)
    return strayed.withColumn("strangeness", F.col("distance") / limit).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("strangeness", F.lit(0.0)) <= 1)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain counts and verdict for every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = materialize(measure(documents), "quality-counts")
    first = judge(measured, references(measured))
    return judge(measured, references(first.where("kept"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "strangeness"
    )
