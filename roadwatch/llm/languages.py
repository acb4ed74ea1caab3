"""Language identification that fuses text, markup, address and host evidence by Bayes' rule.

Four kinds of evidence about a text are combined:

* the likelihood of its byte trigrams under a model of each language, learned
  from labelled texts;
* the language that its markup declares, weighted by how often declarations and
  texts agree over the whole table;
* the address suffix and the host: the share of each language among the texts
  of the host, smoothed towards its domain, that towards its suffix, and that
  towards the whole table.

The shares are grouped sums over all rows.  A text whose trigrams fit a random
mix of bytes better than any language is rejected, and so is a text without any
letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.common import flat_utf8, quoted, row_chunks
from roadwatch.workspace import saved

TABLE = 1 << 15
CHUNK = 1 << 20
# Trigrams of one text are not independent: however long it is, it counts as this many at most.
MOST_TRIGRAMS = 40.0
# Rows of the parent group that a group's own shares are smoothed with.
SMOOTHING = 5.0
NO_LANGUAGE = "und"
_DROPPED = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;")
_LETTERS = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b if b >= 97 and b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def visible_text(html: str) -> str:
    """The text of a page without scripts, styles, comments, tags and entities."""
    return _DROPPED.sub(" ", html)


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table places of the letter trigrams of several texts, and the text that each belongs to.

    Letters are lower-cased bytes; trigrams without a letter or across texts do not count.
    """
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = _LOWER[data].astype(np.uint32)
    place = ((low[:-2] * 0x9E3779B1 + low[1:-1] * 0x85EBCA6B + low[2:] * 0xC2B2AE35) >> 11) & (TABLE - 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    real = _LETTERS[data]
    valid = (owner[:-2] == owner[2:]) & (real[:-2].astype(np.uint8) + real[1:-1] + real[2:] >= 2)
    return place[valid].astype(np.int64), owner[:-2][valid]


class TextModel:
    """Log probabilities of trigrams per language, with a last column for no language at all."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        smooth = counts + 0.5
        self.languages = [*languages, NO_LANGUAGE]
        logs = np.log(smooth / smooth.sum(0))
        self.logs = np.concatenate([logs, np.full((TABLE, 1), -np.log(TABLE))], 1).astype(np.float32)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text the log likelihood of each language, scaled to at most MOST_TRIGRAMS trigrams.

        A text without letters gets minus infinity for every language and 0 for none.
        """
        data, offsets = flat_utf8(texts)
        out = np.zeros((len(texts), len(self.languages)))
        for first, last in row_chunks(offsets, CHUNK):
            bounds = offsets[first:last + 1]
            for at in range(int(bounds[0]), max(int(bounds[-1]), int(bounds[0]) + 1), 8 * CHUNK):
                # A very long text goes on in pieces that share two bytes.
                end = min(at + 8 * CHUNK + 2, int(bounds[-1]))
                places, owner = trigrams(data[at:end], np.clip(bounds, at, end) - at)
                for k in range(len(self.languages)):
                    out[first:last, k] += np.bincount(owner, self.logs[places, k], last - first)
        n = np.maximum(-out[:, -1:] / np.log(TABLE), 1e-9)
        scaled = out * np.minimum(1, MOST_TRIGRAMS / n)
        scaled[n[:, 0] < 0.5] = [*[-np.inf] * (len(self.languages) - 1), 0.0]
        return scaled


def fit_text_model(train: DataFrame) -> TextModel:
    """Learn the trigram model from a bounded sample of rows (``text``, ``lang``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_utf8(batch.column(0))
            names, code = np.unique(np.array(batch.column(1).to_pylist(), object).astype(str), return_inverse=True)
            table = np.zeros(TABLE * len(names), np.int64)
            for first, last in row_chunks(offsets, CHUNK):
                places, owner = trigrams(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                table += np.bincount(code[first:last][owner] * TABLE + places, minlength=len(table))
            seen = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[seen // TABLE]), pa.array(seen % TABLE), pa.array(table[seen])], ["lang", "place", "n"])

    found = (train.select("text", "lang").mapInArrow(count, "lang string, place long, n long")
             .groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.zeros((TABLE, len(languages)))
    counts[found["place"], found["lang"].map({v: k for k, v in enumerate(languages)}).astype(int)] = found["n"]
    return TextModel(languages, counts)


def training_texts(docs: DataFrame, max_rows: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """At most ``max_rows`` different labelled texts in hash order, as (``text``, ``lang``)."""
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("h"))
    last = known.select("h").distinct().orderBy("h").limit(max_rows).agg(F.max("h")).first()[0]
    drawn = known.where(F.col("h") <= F.lit(last)).groupBy("h").agg(F.min(F.struct("text", "lang")).alias("row"))
    return saved(drawn.select("row.*"), "language-texts")


def with_text_evidence(rows: DataFrame, model: TextModel, keep: list[str], texts_of) -> DataFrame:
    """The columns ``keep`` and ``logs``, the text evidence of each row; ``texts_of`` takes the texts from a batch."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(list(model.evidence(texts_of(batch))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), found], [*keep, "logs"])

    schema = T.StructType([*[T.StructField(c, rows.schema[c].dataType) for c in keep], T.StructField("logs", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(score, schema)


def _posterior(logs: Column) -> Column:
    """Probabilities from unnormalised log probabilities."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def group_priors(evidence: DataFrame, width: int) -> DataFrame:
    """Smoothed shares of the languages per ``host``, ``domain`` and ``suffix``, from column ``logs``.

    Posterior sums are grouped per host first, so a host with most of the rows
    is one row per task before the shuffle.  The result has one row per host.
    """
    places = range(width)
    share = evidence.withColumn("p", _posterior(F.col("logs")))
    hosts = saved(share.groupBy("host", "domain", "suffix").agg(
        *[F.sum(F.col("p")[k]).alias(f"n{k}") for k in places]), "language-hosts")
    total = "(" + " + ".join(f"n{k}" for k in places) + ")"

    def sums(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in places])

    def smoothed(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Shares from own sums and those of the parent group (column ``above``)."""
        shares = F.expr("array(" + ", ".join(f"(n{k} + {SMOOTHING} * above[{k}]) / ({total} + {SMOOTHING})" for k in places) + ")")
        return rows.select(*keys, shares.alias("share"))

    everything = hosts.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0.0)).alias(f"n{k}") for k in places]).select(
        F.expr("array(" + ", ".join(f"(n{k} + 1) / ({total} + {width})" for k in places) + ")")).first()[0]
    suffixes = smoothed(sums("suffix").withColumn("above", F.array(*map(F.lit, everything))), ["suffix"])
    domains = smoothed(sums("suffix", "domain").join(suffixes.withColumnRenamed("share", "above"), "suffix"), ["suffix", "domain"])
    return saved(smoothed(hosts.join(domains.withColumnRenamed("share", "above"), ["suffix", "domain"]), ["host"]), "language-priors")


def declared_weights(evidence: DataFrame, width: int) -> DataFrame:
    """Per declared language the log probability of the declaration given each language."""
    p = evidence.where("declared <> ''").withColumn("p", _posterior(F.col("logs")))
    seen = p.groupBy("declared").agg(*[F.sum(F.col("p")[k]).alias(f"n{k}") for k in range(width)])
    totals = saved(seen, "language-declared")
    all_rows = totals.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0.0)).alias(f"n{k}") for k in range(width)]).first()
    kinds = totals.count() + 1
    logs = F.array(*[F.log((F.col(f"n{k}") + 1) / (all_rows[k] + kinds)) for k in range(width)])
    return saved(totals.select("declared", logs.alias("declared_logs")), "language-declarations")


def identified(evidence: DataFrame, priors: DataFrame, model: TextModel, declared: DataFrame | None = None) -> DataFrame:
    """Add ``language``, ``probability`` and ``accepted`` to rows with ``host`` and ``logs`` (and ``declared``)."""
    rows = evidence.join(priors, "host", "left")
    zero = F.array(*[F.lit(0.0)] * len(model.languages))
    weights = [F.transform(F.col("share"), lambda x: F.log(x))]
    if declared is not None:
        rows = rows.join(declared, "declared", "left")
        weights.append(F.coalesce("declared_logs", zero))
    fused = F.col("logs")
    for more in weights:
        fused = F.zip_with(fused, more, lambda a, b: a + b)
    names = F.array(*map(F.lit, model.languages))
    best = F.array_max("posterior")
    return (rows.withColumn("logs", fused).withColumn("posterior", _posterior(F.col("logs")))
            .withColumn("probability", best)
            .withColumn("language", F.element_at(names, F.array_position("posterior", best).cast("int")))
            .withColumn("accepted", F.col("language") != NO_LANGUAGE)
            .drop("share", "declared_logs", "posterior", "logs"))


def identify_pages(pages: DataFrame, model: TextModel, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The language of every page: key, ``host``, ``declared``, ``language``, ``probability``, ``accepted``.

    ``declared`` is the main part of the markup's ``lang`` attribute ('' without
    one).  Null addresses share the empty host; a null or empty page has no
    letters, so it is rejected as 'und'.  Repeated rows are kept.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    declared = F.lower(F.coalesce(F.regexp_extract(
        F.col(html), r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]{2,3})", 1), F.lit("")))
    rows = pages.select(F.col(key).alias("k"), host.alias("host"), declared.alias("declared"), F.col(html).alias("html"))
    texts = lambda batch: pa.array([visible_text(t.as_py() or "") for t in batch.column("html")], pa.string())
    evidence = saved(with_text_evidence(rows, model, ["k", "host", "declared"], texts), "language-evidence")
    evidence = (evidence.withColumn("suffix", F.substring_index("host", ".", -1))
                .withColumn("domain", F.substring_index("host", ".", -2)))
    width = len(model.languages)
    found = identified(evidence, group_priors(evidence, width), model, declared_weights(evidence, width))
    return found.select(F.col("k").alias(key), "host", "declared", "language", "probability", "accepted")


def keep_identified(docs: DataFrame, model: TextModel, text: str = "text", source: str = "source") -> DataFrame:
    """The documents whose language can be told, with their columns unchanged.

    Documents have no markup or address; their ``source`` serves as the host.
    Texts are not shuffled: only sums per source are, and those are joined back.
    """
    host = F.coalesce(quoted(source).cast("string"), F.lit(""))
    scored = with_text_evidence(docs.select(host.alias("host"), quoted(text).alias("text")), model, ["host"],
                                lambda batch: batch.column("text"))
    groups = scored.withColumn("suffix", F.lit("")).withColumn("domain", F.lit(""))
    priors = group_priors(groups, len(model.languages))
    whole = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), host.alias("host"))
    evidence = with_text_evidence(whole, model, ["row", "host"], lambda batch: pc.struct_field(batch.column("row"), text))
    return identified(evidence, priors, model).where("accepted").select("row.*")
