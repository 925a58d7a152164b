"""Language identification by Bayesian evidence fusion.

Four kinds of evidence are multiplied into a posterior over languages:

* the text, under a model of three-symbol runs per language;
* the declared language, weighted by how often such declarations agree with texts;
* the address suffix and the host, as priors: language counts of all texts of a
  host, smoothed towards those of its suffix, which are smoothed towards those of
  the whole corpus. A row's own text is taken out of the counts first.

The languages are those that the labelled texts name, however many. A text that
fits none of them better than random symbols do is ``und`` (undetermined). Rows
are read twice: for the counts, which are grouped aggregations, and for the
answer. Rows themselves are not shuffled unless the table of hosts is too large
to be broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.symbol_losses import SYMBOLS, losses
from postlake.llm.tables import in_small_batches, read_corpus
from postlake.llm.text import IS_LETTER, add_counts, slices, sums, symbol_grams
from postlake.session import cut_lineage

UNDETERMINED = "und"
# Codes that stand for no single language.
NO_LANGUAGE = ("mis", "mul", "und", "zxx")
ORDER = 3
# Letters of a text are not independent; their evidence is taken at this power.
TEXT_POWER = 0.5
# Counts that a host, a suffix or a declaration starts with.
PRIOR_ROWS = 10.0
UNDETERMINED_SHARE = 0.001
MIN_CONFIDENCE = 0.5


def language_code(declared: Column) -> Column:
    """Lower-case code of two or three letters that a declaration such as ``en-GB`` starts with, else empty."""
    code = F.lower(F.regexp_extract(F.coalesce(declared, F.lit("")), "^([A-Za-z]{2,3})(?![A-Za-z])", 1))
    return F.when(code.isin(*NO_LANGUAGE), "").otherwise(code)


@dataclass(frozen=True)
class TextModel:
    """Languages in order of their codes, and the loss of each symbol run under each of them."""

    languages: tuple[str, ...]
    losses: np.ndarray


def fit_texts(labelled: DataFrame, text: str = "text", lang: str = "lang") -> TextModel:
    """Learn every language that ``labelled`` names from all of its texts.

    Rows without a language code are left out. Without any, the model has no
    language. It takes a megabyte for each language, whatever the table's size.
    """
    named = labelled.select(F.col(text).alias("text"), language_code(F.col(lang)).alias("lang")).where("lang != ''")
    languages = tuple(sorted(row.lang for row in named.select("lang").distinct().collect()))
    if not languages:
        return TextModel((), np.zeros((0, SYMBOLS**ORDER), np.float32))
    place = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            of = np.array([place[v] for v in batch.column(1).to_pylist()])
            for first, run in slices(batch.column(0).to_pylist()):
                grams, bounds = symbol_grams(run, ORDER)
                each = np.repeat(of[first : first + len(run)], np.diff(bounds))
                for i in np.unique(each):
                    held[i] = add_counts(held.get(i), grams[each == i])
        for i, (grams, counts) in held.items():
            columns = [pa.array(np.full(len(grams), i)), pa.array(grams.astype(np.int64)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["language", "gram", "n"])

    counts = in_small_batches(named).mapInArrow(count, "language long, gram long, n long")
    rows = counts.groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    dense = np.zeros((len(languages), SYMBOLS**ORDER), np.float32)
    dense[rows["language"].to_numpy(), rows["gram"].to_numpy()] = rows["n"].to_numpy()
    return TextModel(languages, np.stack([losses(d) for d in dense]))


def _text_evidence(model: TextModel):
    """Log-likelihood of a text's letters under each language, relative to random symbols."""
    gains = np.ascontiguousarray((math.log(SYMBOLS) - model.losses).T)
    gains[~IS_LETTER[np.arange(len(gains)) % SYMBOLS]] = 0
    # A few languages at a time, so that memory doesn't grow with their number.
    few = [np.ascontiguousarray(gains[:, i : i + 4]) for i in range(0, len(model.languages), 4)]

    @F.pandas_udf("array<double>")
    def evidence(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            found = []
            for _, run in slices(series.tolist()):
                grams, bounds = symbol_grams(run, ORDER)
                found.extend(np.hstack([sums(g[grams], bounds) for g in few]) * TEXT_POWER)
            yield pd.Series(found, dtype=object)

    return evidence


def _best(scores: Column) -> Column:
    """Place of the largest positive score, else -1."""
    top = F.array_max(scores)
    return F.when(top > 0, F.array_position(scores, top) - 1).otherwise(F.lit(-1).cast("long"))


def _shares(counts: list[Column], towards: list[Column]) -> list[Column]:
    total = sum(counts[1:], counts[0])
    return [(n + PRIOR_ROWS * p) / (total + PRIOR_ROWS) for n, p in zip(counts, towards)]


def identify_languages(
    rows: DataFrame, model: TextModel, text: Column, declared: Column, suffix: Column, host: Column
) -> DataFrame:
    """All ``rows`` as struct ``row``, with language and confidence.

    Any evidence may be null or empty. A row without text is judged by the
    rest of its evidence. Repeated rows are judged alike, and an empty table
    gives an empty one. ``language`` is one of the model's or UNDETERMINED.
    """
    languages = model.languages
    if not languages:
        return rows.select(F.struct("*").alias("row"), F.lit(UNDETERMINED).alias("language"), F.lit(1.0).alias("confidence"))
    stated = language_code(declared)
    clean = F.coalesce(text, F.lit(""))
    evidence = in_small_batches(rows).select(
        F.struct("*").alias("row"),
        F.when(stated.isin(*languages), stated).otherwise("").alias("declared"),
        F.coalesce(suffix, F.lit("")).alias("suffix"),
        F.coalesce(host, F.lit("")).alias("host"),
        _text_evidence(model)(clean).alias("scores"),
    ).withColumn("best", _best(F.col("scores")))

    every = range(len(languages))
    counted = evidence.groupBy("declared", "suffix", "host").agg(
        *(F.sum((F.col("best") == i).cast("long")).alias(f"n{i}") for i in every)
    )
    counted = cut_lineage(counted, "language-counts")
    totals = [F.sum(f"n{i}").alias(f"n{i}") for i in every]
    stated_rows = {r.declared: [r[f"n{i}"] for i in every] for r in counted.groupBy("declared").agg(*totals).collect()}
    texts_of = [sum(n[i] for n in stated_rows.values()) for i in every]
    all_texts = sum(texts_of)
    overall = [F.lit((n + 1) / (all_texts + len(languages))) for n in texts_of]

    def says(value: str) -> list[float]:
        """Log-probability of a declaration given each language."""
        n = stated_rows.get(value, [0] * len(languages))
        return [math.log((n[i] + 1) / (texts_of[i] + len(languages) + 1)) for i in every]

    saying = F.create_map(*(x for v in ("", *languages) for x in (F.lit(v), F.array(*map(F.lit, says(v))))))

    by_suffix = counted.groupBy(F.col("suffix").alias("s")).agg(*(F.sum(f"n{i}").alias(f"s{i}") for i in every))
    by_host = counted.groupBy(F.col("suffix").alias("s"), F.col("host").alias("h")).agg(*totals)
    priors = by_host.join(by_suffix, "s").select("s", "h", F.array(*(f"n{i}" for i in every)).alias("host_n"), F.array(*(f"s{i}" for i in every)).alias("suffix_n"))

    def without_own(name: str) -> list[Column]:
        return [F.col(name)[i] - (F.col("best") == i).cast("long") for i in every]

    prior = _shares(without_own("host_n"), _shares(without_own("suffix_n"), overall))
    fused = [F.col("scores")[i] + F.log(prior[i]) + saying[F.col("declared")][i] for i in every]
    # Random symbols, with any declaration equally likely.
    fused.append(F.lit(math.log(UNDETERMINED_SHARE / (len(languages) + 1))))
    judged = evidence.join(priors, (F.col("suffix") == F.col("s")) & (F.col("host") == F.col("h"))).select(
        "row", F.array(*fused).alias("fused")
    )
    top = F.array_max("fused")
    weight = F.aggregate(F.transform("fused", lambda x: F.exp(x - top)), F.lit(0.0), lambda a, x: a + x)
    names = F.array(*map(F.lit, (*languages, UNDETERMINED)))
    return judged.select(
        "row", F.element_at(names, F.array_position("fused", top).cast("int")).alias("language"), (1 / weight).alias("confidence")
    )


def page_text(html: str) -> Column:
    """Page text without markup, character references, scripts and styles."""
    return F.regexp_replace(F.col(html), r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&[#\w]+;?", " ")


def run_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page, from its text, markup and address."""
    pages = read_corpus(spark, root, "pages")
    host = F.lower(F.regexp_extract("url", r"://([^/?#:]*)", 1))
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)
    model = fit_texts(read_corpus(spark, root, "documents"))
    judged = identify_languages(pages, model, page_text("html"), declared, F.substring_index(host, ".", -1), host)
    return judged.select("row.page_id", "row.url", "language", "confidence")


def accepted_documents(docs: DataFrame) -> DataFrame:
    """Documents in one of the languages that ``lang`` names, all columns kept.

    The ``lang`` column is the declaration and ``source`` the host. Documents
    without text, or whose language stays undetermined or doubtful, go.
    """
    judged = identify_languages(docs, fit_texts(docs), F.col("text"), F.col("lang"), F.lit(""), F.col("source"))
    kept = (F.col("language") != UNDETERMINED) & (F.col("confidence") >= MIN_CONFIDENCE) & (F.trim("row.text") != "")
    return judged.where(kept).select("row.*")
