"""Sampling documents so that sources, languages and topics reach target shares of all tokens."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "other"

# Words that tell a text's topic; a text belongs to the topic with most different words in it.
TOPIC_WORDS = {
    "law": ("law", "court", "license", "licence", "copyright", "contract", "liability", "warranty", "rights"),
    "software": ("software", "code", "function", "server", "install", "file", "api", "version", "bug"),
    "science": ("research", "theory", "energy", "species", "experiment", "chemical", "planet", "physics", "cell"),
    "commerce": ("price", "buy", "order", "shipping", "sale", "customer", "discount", "payment", "market"),
}


def topic_of(text: Column, topics: Mapping[str, Iterable[str]] = TOPIC_WORDS) -> Column:
    """The topic with most of its words in the text, the first by order among equals; without any, or for null, ``other``."""
    words = F.split(F.lower(text), r"[^\p{L}]+")
    hits = [F.struct(F.coalesce(F.array_size(F.array_intersect(words, F.array(*map(F.lit, listed)))), F.lit(0)).alias("n"),
                     F.lit(-i).alias("i"), F.lit(name).alias("topic")) for i, (name, listed) in enumerate(topics.items())]
    # Where no topic has a word, the last entry is the largest.
    return F.array_max(F.array(*hits, F.struct(F.lit(0).alias("n"), F.lit(1).alias("i"), F.lit(OTHER).alias("topic"))))["topic"]


def within(targets: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The targets with none above its limit; the others make up for those in proportion."""
    full = np.zeros(len(targets), bool)
    while True:
        open_target = targets[~full].sum()
        scale = max(0.0, 1 - most[full].sum()) / open_target if open_target else 0.0
        more = ~full & (targets * scale > most)
        if not more.any():
            return np.where(full, most, targets * scale)
        full |= more


def rake(weights: np.ndarray, targets: list[np.ndarray], tolerance: float = 1e-6, rounds: int = 1000,
         share: float = 0.0) -> list[np.ndarray]:
    """Factors along each axis that bring the table's marginal sums to the targets, by iterative proportional fitting.

    Targets are shares; labels without any weight are left out and the rest scaled up.
    With ``share``, the sums are those of a draw of that share of the weight, in
    which no cell gives more than it has: factors beyond that count as far as the
    cell reaches, and labels with too little for their target give all they have.
    """
    axes = range(weights.ndim)
    sums = [weights.sum(axis=tuple(a for a in axes if a != axis)) for axis in axes]
    targets = [np.where(s > 0, t, 0) for s, t in zip(sums, targets)]
    targets = [t / t.sum() if t.sum() else t for t in targets]
    most = weights / (share * weights.sum()) if share and weights.any() else np.inf
    if share and weights.any():
        targets = [within(t, s / (share * weights.sum())) for t, s in zip(targets, sums)]
    factors = [np.ones(len(t)) for t in targets]
    factors[0] /= weights.sum() or 1.0  # below every limit, as factors beyond one only come down slowly
    for _ in range(rounds):
        furthest = 0.0
        for axis in axes:
            scaled = weights
            for a, factor in enumerate(factors):
                scaled = scaled * factor.reshape([-1 if b == a else 1 for b in axes])
            now = np.minimum(scaled, most).sum(axis=tuple(a for a in axes if a != axis))
            change = np.divide(targets[axis], now, out=np.ones_like(now), where=now > 0)
            # Targets that contradict each other drive factors apart without end.
            factors[axis] = np.where(targets[axis] > 0, np.clip(factors[axis] * change, 1e-90, 1e90), 0)
            furthest = max(furthest, np.abs(change[targets[axis] > 0] - 1).max(initial=0))
        if furthest < tolerance:
            break
    return factors


def draw_chances(weights: np.ndarray, factors: np.ndarray, share: float) -> np.ndarray:
    """Chances in proportion to the factors, 1 at most, that draw ``share`` of the weight on average.

    Where chances reach 1, all there is gets drawn and the rest makes up for it.
    """
    wanted, full = share * weights.sum(), np.zeros(weights.shape, bool)
    while True:
        open_weight = (weights * factors)[~full].sum()
        scale = max(0.0, wanted - weights[full].sum()) / open_weight if open_weight else 0.0
        more = ~full & (factors * scale > 1)
        if not more.any():
            return np.where(full, 1.0, factors * scale)
        full |= more


def fit_draw(weights: np.ndarray, targets: list[np.ndarray], share: float) -> np.ndarray:
    """The chance of each cell in a draw of ``share`` of the weight that comes as close to the targets as it can."""
    product = np.ones_like(weights)
    for axis, factor in enumerate(rake(weights, targets, 1e-4, share=share)):
        product *= factor.reshape([-1 if a == axis else 1 for a in range(weights.ndim)])
    chances = draw_chances(weights, product, share)
    return np.where(chances > 0.9999, 1.0, chances)  # raking only comes near the factors of cells taken whole


def largest_share(weights: np.ndarray, targets: list[np.ndarray], least: float = 0.1, tolerance: float = 0.005) -> float:
    """The largest share of the weight that can be drawn with the target shares, to within ``tolerance`` of each.

    Labels that would hold the draw below ``least`` of the weight are scarce: they
    are taken whole, and the shares hold among the others. Targets that
    contradict each other are missed by no more than in a draw of ``least``.
    """
    if not weights.any():
        return 1.0
    others = [tuple(a for a in range(weights.ndim) if a != axis) for axis in range(weights.ndim)]
    judged = [(target > 0) & (weights.sum(axis=rest) >= least * target / target.sum() * weights.sum()) & (weights.sum(axis=rest) > 0)
              for target, rest in zip(targets, others)]

    def miss(share: float) -> float:
        drawn = weights * fit_draw(weights, targets, share)
        ratios = [drawn.sum(axis=rest)[of] / target[of] for target, rest, of in zip(targets, others, judged) if of.any()]
        return max((1 - r.min() / r.max() for r in ratios), default=0.0)

    allowed = miss(least) + tolerance
    if miss(1.0) <= allowed:
        return 1.0
    low, high = least, 1.0
    while high - low > 0.001:
        middle = (low + high) / 2
        low, high = (middle, high) if miss(middle) <= allowed else (low, middle)
    return low


def with_other(listed: np.ndarray, held: np.ndarray) -> np.ndarray:
    """The listed labels' shares, and one for all other labels, whose weight is the last one held.

    The others get what the listed shares leave of 1. If that is nothing, they
    keep the share that they have, and the listed ones share the rest.
    """
    left = 1 - listed.sum()
    if left > 1e-9 or not held.sum():
        return np.append(listed, max(0.0, left))
    kept = held[-1] / held.sum()
    present = listed[held[:-1] > 0].sum()
    return np.append(listed * ((1 - kept) / present if present else 0.0), kept)


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]], share: float | None = None, tokens: Column | None = None,
        seed: int = 42, text_column: str = "text") -> DataFrame:
    """``docs`` with the probability that calibrated sampling gives each one, and whether it is drawn.

    ``targets`` has the wanted share of tokens by label for each column it
    names; labels that it does not list count as ``other``. Unless that is listed
    too, it gets what the listed shares leave of 1, or if they leave nothing, the
    share that it has in ``docs``, so no label is shut out unasked. One aggregation adds up the tokens of each combination of
    listed labels, the only thing that reaches the driver: its size depends on
    ``targets``, not on the input. Raking then finds one factor for each label. A
    document's probability is the product of its factors, 1 at most, so that
    ``share`` of all tokens is drawn on average; by default the largest share at
    which the targets hold. Nothing is repeated: labels with far too little text
    for their share are taken whole, and the others, among which the shares
    hold, make up for them.

    ``tokens`` is a document's weight, a quarter of its UTF-8 bytes by default.
    The draw depends on ``seed`` and the row's values alone, so a repeated task
    draws the same; equal rows are drawn or left together. Null labels count as ``other``, null texts weigh nothing. Adds
    ``n_tokens``, ``probability`` and ``drawn``; an empty table stays empty.
    """
    tokens = F.ceil(F.octet_length(text_column) / 4) if tokens is None else tokens
    marked = docs.withColumn("n_tokens", F.coalesce(tokens.cast("long"), F.lit(0)))
    labels = {column: [*(label for label in shares if label != OTHER), OTHER] for column, shares in targets.items()}
    at = {column: F.coalesce(*(F.when(F.col(column) == label, i) for i, label in enumerate(listed[:-1])), F.lit(len(listed) - 1))
          for column, listed in labels.items()}
    table = np.zeros([len(listed) for listed in labels.values()])
    for *cell, weight in marked.select(*(i.alias(f"at_{n}") for n, i in enumerate(at.values())), "n_tokens").groupBy(
            *(f"at_{n}" for n in range(len(at)))).agg(F.sum("n_tokens")).collect():
        table[tuple(cell)] = weight
    wanted = []
    for axis, (column, listed) in enumerate(labels.items()):
        shares = np.array([targets[column].get(label, 0.0) for label in listed], float)
        held = table.sum(axis=tuple(a for a in range(table.ndim) if a != axis))
        wanted.append(shares if OTHER in targets[column] else with_other(shares[:-1], held))
    chances = fit_draw(table, wanted, largest_share(table, wanted) if share is None else share)
    place = F.lit(0)
    for (column, listed), i in zip(labels.items(), at.values()):
        place = place * len(listed) + i
    probability = F.element_at(F.lit(chances.ravel().tolist()), place + 1)
    drawn = F.pmod(F.xxhash64(F.lit(seed), *docs.columns), F.lit(2 ** 52)) / float(2 ** 52)
    return marked.withColumn("probability", probability).withColumn("drawn", drawn < F.col("probability"))
