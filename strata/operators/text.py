"""Text operators over token arrays: stop-word removal, lemmatisation, lexicon
polarity, suffix stemming and term weights.

Dictionaries are DataFrames the caller supplies, of any size. Each distinct token is
looked up once, in all dictionaries a job needs; the answers then go back to the places
where the token stands. Adaptive execution broadcasts the answers when they turn out to
be small, and splits frequent tokens over several tasks when they don't.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import token_key
from strata.operators.keys import global_row_number, has_at_most, salted_left_join

# Suffix rules of the light English stemmer, suffix -> replacement. The longest
# matching suffix applies, and only when at least three characters precede it.
SUFFIX_RULES = [
    ("sses", "ss"),
    ("ies", "y"),
    ("ss", "ss"),
    ("ing", ""),
    ("ed", ""),
    ("ly", ""),
    ("s", ""),
]
MIN_STEM = 3

# Vocabularies up to this many terms are broadcast when weighting terms.
BROADCAST_VOCABULARY_ROWS = 2_000_000


# Lexicon values: the product of two of them is exact in SCORE, so its sign is too.
ENTRY, SCORE = "decimal(18,16)", "decimal(38,32)"


def annotate_tokens(
    df: DataFrame,
    id_col: str,
    tokens_col: str,
    out_col: str,
    stop_words: DataFrame | None = None,
    lemmas: DataFrame | None = None,
    lexicon: DataFrame | None = None,
    key_fn: Callable[[Column], Column] = token_key,
) -> DataFrame:
    """Add ``out_col``: for each token, in order, a struct of ``token``, ``stop`` (whether
    it is a stop word), ``lemma`` (the token itself if it has none; the smallest of
    several), and the ``polarity`` and ``factor`` of ``key_fn(lemma)``. Dictionaries that
    aren't given know no word. ``id_col`` must tell the rows of ``df`` apart.
    """
    places = df.select(id_col, F.posexplode(tokens_col).alias("__at", "token"))
    words = places.select("token").distinct().withColumn("stop", F.lit(False)).withColumn("lemma", F.col("token"))
    if stop_words is not None:
        listed = stop_words.select(F.col("word").alias("token"), F.lit(True).alias("__stop")).distinct()
        words = words.join(listed, "token", "left").withColumn("stop", F.col("__stop").isNotNull()).drop("__stop")
    if lemmas is not None:
        forms = lemmas.groupBy(F.col("form").alias("token")).agg(F.min("lemma").alias("__lemma"))
        words = words.join(forms, "token", "left").withColumn("lemma", F.coalesce("__lemma", "token")).drop("__lemma")
    if lexicon is not None:
        entry = lambda c: F.first(c, ignorenulls=True).cast("string").cast(ENTRY).alias(c)
        entries = lexicon.groupBy(F.col("word").alias("__key")).agg(entry("polarity"), entry("factor"))
        words = words.withColumn("__key", key_fn(F.col("lemma"))).join(entries, "__key", "left").drop("__key")
    else:
        words = words.select("*", *(F.lit(None).cast(ENTRY).alias(c) for c in ("polarity", "factor")))
    told = words.where("stop OR lemma <> token OR polarity IS NOT NULL OR factor IS NOT NULL")
    word = F.struct("__at", "token", F.coalesce("stop", F.lit(False)).alias("stop"), F.coalesce("lemma", "token").alias("lemma"), "polarity", "factor")
    found = places.join(told, "token", "left").groupBy(id_col).agg(F.sort_array(F.collect_list(word)).alias(out_col))
    # blank texts have no tokens, NULL texts no array
    none = F.when(F.col(tokens_col).isNotNull(), F.array().cast(found.schema[out_col].dataType))
    return df.join(found.withColumnRenamed(out_col, "__found"), id_col, "left").withColumn(out_col, F.coalesce("__found", none)).drop("__found")


def join_tokens(tokens: Column) -> Column:
    """Tokens joined with single spaces ('' when none, NULL when NULL)."""
    return F.array_join(tokens, " ")


def _kept(words: str, part: str) -> Column:
    return F.transform(F.filter(words, lambda w: ~w["stop"]), lambda w: w[part])


def remove_stop_words(df: DataFrame, id_col: str, tokens_col: str, stop_words: DataFrame, out_col: str) -> DataFrame:
    """Drop tokens exactly equal (case-sensitive) to a listed word; the others keep
    their order and repeats."""
    looked = annotate_tokens(df, id_col, tokens_col, "__words", stop_words=stop_words)
    return looked.withColumn(out_col, _kept("__words", "token")).drop("__words")


def lemmatize(df: DataFrame, id_col: str, tokens_col: str, lemmas: DataFrame, out_col: str) -> DataFrame:
    """Replace each token equal to a listed form by its lemma."""
    looked = annotate_tokens(df, id_col, tokens_col, "__words", lemmas=lemmas)
    return looked.withColumn(out_col, _kept("__words", "lemma")).drop("__words")


def preprocess(df: DataFrame, id_col: str, tokens_col: str, stop_words: DataFrame, lemmas: DataFrame, lexicon: DataFrame,
               out_col: str, text_col: str | None = None) -> DataFrame:
    """Tokens without stop words, lemmatised. Negators and intensifiers stay although they
    may be listed as stop words, as they change the next word's score. With ``text_col``,
    also the ``polarity`` and ``sentiment`` of what is left."""
    modifiers = lexicon.where(F.col("factor").isNotNull()).select("word")
    stops = stop_words.join(modifiers, "word", "left_anti")
    looked = annotate_tokens(df, id_col, tokens_col, "__words", stops, lemmas, lexicon if text_col else None)
    out = looked.withColumn(out_col, _kept("__words", "lemma"))
    if text_col:
        out = _scored(out.withColumn("__words", F.filter("__words", lambda w: ~w["stop"])), "__words", text_col)
    return out.drop("__words")


def polarity(df: DataFrame, id_col: str, tokens_col: str, lexicon: DataFrame, text_col: str,
             key_fn: Callable[[Column], Column] = token_key) -> DataFrame:
    """Add ``polarity`` (mean token score in [-1, 1]) and ``sentiment``.

    A token scores when its key (lowercased, outer non-alphanumerics trimmed, unless
    ``key_fn`` says otherwise) has a polarity p: p, or p times the previous token's factor,
    clamped to [-1, 1], when the previous token is a modifier. No scoring token gives 0 and
    NULL text gives NULL.
    """
    looked = annotate_tokens(df, id_col, tokens_col, "__words", lexicon=lexicon, key_fn=key_fn)
    return _scored(looked, "__words", text_col).drop("__words")


def _scored(df: DataFrame, words: str, text_col: str) -> DataFrame:
    """Polarity and sentiment of annotated tokens, by one fold from left to right. Scores
    are summed as decimals, so that scores that cancel give exactly zero."""
    one = F.lit(1).cast(SCORE)
    start = F.struct(F.lit(0).cast(SCORE).alias("sum"), F.lit(0).alias("n"), F.lit(None).cast(ENTRY).alias("prev"))

    def step(acc: Column, word: Column) -> Column:
        p = word["polarity"]
        f = acc["prev"]
        # least/greatest skip NULLs, so the clamp only runs for a scoring token.
        clamped = F.least(one, F.greatest(-one, (p * f).cast(SCORE)))
        score = F.when(p.isNull(), F.lit(None)).when(f.isNotNull(), clamped).otherwise(p).cast(SCORE)
        return F.struct(
            F.when(score.isNotNull(), (acc["sum"] + score).cast(SCORE)).otherwise(acc["sum"]).alias("sum"),
            (acc["n"] + F.when(score.isNotNull(), 1).otherwise(0)).alias("n"),
            word["factor"].alias("prev"),
        )

    is_null = F.col(text_col).isNull()
    mean = (F.col("__acc.sum") / F.col("__acc.n")).cast("double")
    return (
        df.withColumn("__acc", F.aggregate(F.col(words), start, step))
        .withColumn("polarity", F.when(is_null, F.lit(None)).when(F.col("__acc.n") == 0, F.lit(0.0)).otherwise(mean))
        .withColumn("sentiment", sentiment_label(F.col("__acc.sum"), is_null))
        .drop("__acc")
    )


def sentiment_label(score: Column, is_null: Column | None = None) -> Column:
    """'positive' above zero, 'negative' below, otherwise 'neutral'."""
    label = F.when(score > 0, F.lit("positive")).when(score < 0, F.lit("negative")).otherwise(F.lit("neutral"))
    return F.when(is_null, F.lit(None).cast("string")).otherwise(label) if is_null is not None else label


def stem(token: Column, rules: Sequence[tuple[str, str]] = SUFFIX_RULES, min_stem: int = MIN_STEM) -> Column:
    """Apply the longest matching suffix rule, when enough characters precede it;
    otherwise the token is its own stem."""
    out = token
    for suffix, repl in sorted(rules, key=lambda r: len(r[0])):
        n = len(suffix)
        head = F.left(token, F.length(token) - n)
        applied = F.when(F.length(token) - n >= min_stem, F.concat(head, F.lit(repl))).otherwise(token)
        out = F.when(token.endswith(suffix), applied).otherwise(out)
    return out


def term_keys(tokens: Column) -> Column:
    """Lowercased tokens trimmed of outer non-alphanumerics; empty results dropped."""
    return F.filter(F.transform(tokens, token_key), lambda k: k != "")


def term_frequencies(docs: DataFrame, id_col: str, terms_col: str) -> DataFrame:
    """(id, term, tf) for every term occurring in a document."""
    return docs.select(id_col, F.explode(terms_col).alias("term")).groupBy(id_col, "term").agg(
        F.count(F.lit(1)).alias("tf")
    )


def term_index(docs: DataFrame, terms_col: str) -> DataFrame:
    """(term, index) of all terms, numbered from 0 on the cluster: the most frequent
    first, ties in the order of the terms."""
    counts = docs.select(F.explode(terms_col).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return global_row_number(counts, [F.col("n").desc(), F.col("term")], "index", start=0).select("term", "index")


def join_terms(rows: DataFrame, vocabulary: DataFrame, id_col: str) -> DataFrame:
    """Add the columns of a vocabulary, which has one row per ``term``, to rows with
    terms; they are NULL for unknown terms. A vocabulary beyond the checked bound of a
    broadcast is joined by shuffle, with hot terms spread over tasks by ``id_col``."""
    if has_at_most(vocabulary, BROADCAST_VOCABULARY_ROWS):
        return rows.join(F.broadcast(vocabulary), "term", "left")
    named = vocabulary.withColumnRenamed("term", "__term")
    return salted_left_join(rows, named, "term", "__term", salt_source=F.col(id_col)).drop("__term")


def tfidf(docs: DataFrame, id_col: str, terms_col: str) -> DataFrame:
    """(id, term, tf, df, tfidf) with tfidf = tf * ln((N + 1) / (df + 1)), N the
    number of documents, those without terms included.

    Document frequencies are one partially aggregated count per term. A
    vocabulary under the checked bound is broadcast back to the term rows, so a
    term occurring in most documents causes no skew; a larger one is joined by
    shuffle with hot terms salted across tasks.
    """
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    tf = term_frequencies(docs, id_col, terms_col)
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weighted = join_terms(tf, df_, id_col)
    return weighted.select(
        id_col, "term", F.col("tf").cast("long").alias("tf"), F.col("df").cast("long").alias("df"),
        (F.col("tf") * F.ln((n_docs + 1) / (F.col("df") + 1))).alias("tfidf"),
    )
