"""Document rates that bring a corpus to target shares of its domains.

Documents do not belong to one domain each: a classifier learned from a table of
labels gives every document a probability for each domain, so its tokens count
partly towards several.  Non-negative rates per document are then fitted by
projected gradient descent, so that the expected tokens of each domain match the
target.  The first domain is kept whole, and the shares of the others are upper
limits: a corpus with little of them loses nothing for it.  All steps are built-in DataFrame operations, and the driver only sees
one total per domain and step.
"""

from __future__ import annotations

import math
import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import quoted
from roadwatch.workspace import saved

# Words fall into this many classes by hash, which bounds the classifier's table.
WORD_CLASSES = 1 << 16
# Words count as evidence up to this much: those of one text are not independent.
EVIDENCE_WORDS = 200.0
CLOSE_ENOUGH = 1e-4
# The fit ends early when so many steps have not brought the miss down by a hundredth.
PATIENCE = 10


def _split(text: Column) -> Column:
    """The words of a text; one that starts or ends with white space, or is empty, also gives ''."""
    return F.split(F.coalesce(text, F.lit("")), r"\s+")


def _word_class(word: Column) -> Column:
    """Class of a word in lower case, and by whether it is in capitals.  '' has none."""
    return F.when(word != "", F.pmod(F.xxhash64(F.lower(word), word == F.upper(word)), F.lit(WORD_CLASSES)).cast("int"))


def fit_domains(train: DataFrame, width: int) -> tuple[DataFrame, list[float]]:
    """Word weights and log shares of ``width`` domains, from rows (``text``, ``label``: the domain's number).

    The weights have one row per word class (``word``, ``w0``, ``w1``, ...), so
    at most WORD_CLASSES rows.
    """
    words = train.select("label", F.explode(_split(F.col("text"))).alias("word")).where("word <> ''").select("label", _word_class(F.col("word")).alias("word"))
    counted = words.groupBy("word").agg(*[F.count_if(F.col("label") == k).alias(f"n{k}") for k in range(width)])
    counted = saved(counted, "mixing-words")
    totals = counted.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0)) for k in range(width)]).first()
    rows = train.agg(*[F.count_if(F.col("label") == k) for k in range(width)]).first()
    weights = counted.select("word", *[F.log((F.col(f"n{k}") + 0.5) / (totals[k] + 0.5 * WORD_CLASSES)).alias(f"w{k}")
                                       for k in range(width)])
    # Without a label nothing can be told to belong to a domain.
    return saved(weights, "mixing-weights"), [math.log((n + 1) / (sum(rows) + width)) if n or not any(rows) else -math.inf for n in rows]


def domain_posteriors(docs: DataFrame, train: DataFrame, width: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its key ``k``, text hash ``h``, ``n_tokens`` and the probabilities ``p`` of the domains.

    Words are summed per text within the tasks that read them; only these sums
    are shuffled.  A text without words gets the domains' shares of the labels.
    """
    weights, shares = fit_domains(train, width)
    # The text is hashed before its words become rows, or it would be hashed once per word.
    rows = docs.select(quoted(key).alias("k"), F.xxhash64(quoted(text)).alias("h"), F.monotonically_increasing_id().alias("row"),
                       _split(quoted(text)).alias("words"))
    words = rows.select("k", "h", "row", F.explode("words").alias("word"))
    known = words.withColumn("class", _word_class(F.col("word"))).join(
        F.broadcast(weights.withColumnRenamed("word", "class")), "class", "left")
    summed = known.groupBy("k", "h", "row").agg(F.count("class").alias("n_tokens"), *[
        F.coalesce(F.sum(f"w{k}"), F.lit(0.0)).alias(f"s{k}") for k in range(width)])
    scale = F.least(F.lit(1.0), EVIDENCE_WORDS / F.greatest("n_tokens", F.lit(1)))
    logs = [F.col(f"s{k}") * scale + share for k, share in enumerate(shares)]
    top = F.greatest(*logs)
    raised = summed.select("k", "h", "n_tokens", *[F.exp(x - top).alias(f"e{k}") for k, x in enumerate(logs)])
    total = sum((F.col(f"e{k}") for k in range(1, width)), F.col("e0"))
    return raised.select("k", "h", "n_tokens", F.array(*[F.col(f"e{k}") / total for k in range(width)]).alias("p"))


def _rate(p: Column, steps: list[list[float]]) -> Column:
    """The rate of a document after the given gradient steps, each projected to zero or more."""
    dot = lambda step: F.aggregate(F.zip_with(p, step, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    history = F.array(*[F.array(*map(F.lit, s)) for s in steps]) if steps else F.array().cast("array<array<double>>")
    return F.aggregate(history, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - dot(step)))


def target_tokens(found: list[float], shares: list[float]) -> list[float]:
    """Tokens to keep of each domain: all of the first, and of the others as many as their shares of the result allow."""
    whole = {0}
    while True:
        rest = 1 - sum(share for k, share in enumerate(shares) if k not in whole)
        total = sum(found[k] for k in whole) / rest if rest > 0 else math.inf
        scarce = {k for k, share in enumerate(shares) if k not in whole and found[k] < share * total}
        if not scarce:
            return [found[k] if k in whole else share * total for k, share in enumerate(shares)]
        whole |= scarce


def fit_rates(posteriors: DataFrame, shares: list[float]) -> tuple[list[list[float]], float]:
    """Gradient steps of the least-squares fit, and the largest miss as a share of all tokens.

    The targets are those of ``target_tokens``.  Minimises the squared distance between them and the expected tokens
    per domain over all non-negative rates, starting from 1.  A document's step
    depends on its probabilities only, so the steps themselves hold the state:
    no rates are stored between them.
    """
    width = len(shares)
    # Rows with equal probabilities move together, so they are fitted as one.
    cells = saved(posteriors.groupBy(F.transform("p", lambda x: F.round(x, 3)).alias("p"))
                  .agg(F.sum("n_tokens").cast("double").alias("n")).where("n > 0"), "mixing-cells")
    first = cells.agg(*[F.sum(F.col("n") * F.col("p")[k]) for k in range(width)]).first()
    total = sum(x or 0.0 for x in first)
    if not total:
        return [], 0.0
    targets = target_tokens([x / total for x in first], shares)
    steps: list[list[float]] = []
    least, kept = math.inf, 0
    while True:
        made = cells.withColumn("rate", _rate(F.col("p"), steps)).agg(
            *[F.sum(F.col("n") * F.col("rate") * F.col("p")[k]) for k in range(width)],
            *[F.sum(F.when(F.col("rate") > 0, F.col("n")).otherwise(0.0) * F.col("p")[j] * F.col("p")[k]) for j in range(width) for k in range(width)]).first()
        miss = [x / total - t for x, t in zip(made, targets)]
        if max(map(abs, miss)) < 0.99 * least:
            least, kept = max(map(abs, miss)), len(steps)
        if least < CLOSE_ENOUGH or len(steps) - kept >= PATIENCE:
            return steps[:kept], least
        # The gradient is scaled by the curvature that the documents with a rate above zero give, which needs far fewer steps than a size for all.
        curvature = np.array(made[width:]).reshape(width, width) / total
        steps.append([float(x) for x in np.linalg.lstsq(curvature, np.array(miss), rcond=1e-6)[0]])


def document_rates(docs: DataFrame, train: DataFrame, shares: list[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, text hash ``h``, ``n_tokens``, domain probabilities ``p`` and ``rate``.

    ``train`` has texts and the number of their domain (``label``); ``shares``
    are the wanted shares of the domains' tokens and sum to 1; those after the
    first are upper limits.  A null or blank text has no tokens; its rate follows
    from the domains' shares alone.  With no labels the domains are equally likely
    everywhere, which is no reason to drop anything: all rates are 1.  Warns if no
    rates reach the targets.
    """
    posteriors = saved(domain_posteriors(docs, train, len(shares), key, text), "mixing-posteriors")
    steps, miss = ([], 0.0) if train.isEmpty() else fit_rates(posteriors, shares)
    if miss >= CLOSE_ENOUGH:
        warnings.warn(f"the mix is off its target by {miss:.2%} of all tokens in one domain", stacklevel=2)
    return posteriors.withColumn("rate", F.round(_rate(F.col("p"), steps), 3)).withColumnRenamed("k", key)


def mixed_documents(docs: DataFrame, train: DataFrame, shares: list[float], text: str = "text") -> DataFrame:
    """The documents in the target mix, with unchanged columns.

    The whole part of a rate is the number of copies, the rest the chance of one
    more, drawn by a hash of the text.  Equal texts get equal rates.
    """
    rates = document_rates(docs.select(F.lit(0).alias("doc_id"), quoted(text).alias("text")), train, shares)
    chance = F.pmod(F.xxhash64("h", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    # Rates a little off 1 are left-overs of the fit.
    rate = F.when(F.abs(F.col("rate") - 1) < 0.02, 1.0).otherwise(F.col("rate"))
    copies = rates.groupBy("h").agg(F.first(F.floor(rate + chance).cast("int")).alias("copies")).where("copies > 0")
    return (docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), F.xxhash64(quoted(text)).alias("h")).join(copies, "h")
            .select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*"))
