"""Quality rules under weak supervision.

Each rule looks at a few measures of a text and votes for or against it, or abstains. Where most texts
are good, a single vote against a text rejects it, even if its rule is often wrong. Expectation-maximisation estimates from the votes of the whole corpus alone how often each
rule votes each way on good and on bad texts. With that, the votes on a text give the probability that
it is good. Two plain limits stand beside the votes: texts of under ten words, and texts of which over
a fifth is repeated, fail at once.

Everything runs as built-in column expressions. The driver sees one row for each combination of votes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.batches import stored

WINDOW = 5  # words
# What is held of a rule before its votes are seen: how often a vote against a text is right, and how many
# times the rule's own votes this belief weighs. Most bad texts break one rule alone; without the belief,
# nothing would tell such a rule from one that is wrong.
PRECISION, TRUST = 0.95, 9
# The most that a vote for a text adds to its log-odds: a text without one fault may have any other.
MOST_FOR = 0.1
_WHITE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Each rule: a condition to vote against a text, and one to vote for it; neither means that it abstains.
RULES = {
    "length": ("n_words < 10", "n_words >= 50"),
    "symbols": ("n_symbols > 0.2 * n_words", "n_symbols <= 0.02 * n_words"),
    "repetition": ("n_repeat_words > 0.2 * n_words", "n_repeat_words = 0"),
    "lines": ("n_dup_lines > 0.5 * n_lines", "n_dup_lines = 0"),
    "capitals": ("n_capitals > 0.4 * word_chars", "n_capitals <= 0.1 * word_chars"),
    "word_length": ("word_chars < 2.5 * n_words OR word_chars > 15 * n_words", "word_chars BETWEEN 3.5 * n_words AND 10 * n_words"),
    "vocabulary": ("n_words >= 50 AND n_distinct < 0.2 * n_words", "n_distinct >= 0.4 * n_words"),
}


def _without(text: str, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each text: the columns n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words, n_capitals and n_distinct, which ``docs`` must not have. A null text has no words."""
    kept = [F.col(f"`{c}`") for c in docs.columns]
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(*kept, body.alias("_body")).select(
        *kept, "_body", F.array_remove(F.split("_body", r"[ \t-\r]+"), "").alias("_words"),
        F.filter(F.split("_body", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("_lines"))
    following = ", ".join(["w", *(f"get(_words, i + {k})" for k in range(1, WINDOW))])
    counted = split.select(
        *kept, F.size("_words").cast("long").alias("n_words"), _without("_body", _WHITE).cast("long").alias("word_chars"),
        (F.length("_body") - _without("_body", _SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length("_body") - _without("_body", _CAPITALS)).cast("long").alias("n_capitals"),
        F.size("_lines").cast("long").alias("n_lines"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct"),
        F.expr(f"slice(transform(_words, (w, i) -> xxhash64({following})), 1, greatest(size(_words) - {WINDOW - 1}, 0))").alias("_windows"))
    measures = [c for c in counted.columns[len(kept):] if c != "_windows"]
    # only texts with a repeated window need the places of their windows, sorted so that equal ones are neighbours
    placed = counted.select(*kept, *measures, F.expr(
        "CASE WHEN size(array_distinct(_windows)) < size(_windows) "
        "THEN sort_array(transform(_windows, (w, i) -> struct(w AS w, i AS i))) END").alias("_sorted"))
    repeated = placed.select(*kept, *measures, F.expr(
        "sort_array(transform(filter(_sorted, (x, j) -> x.w <=> get(_sorted, j - 1).w OR x.w <=> get(_sorted, j + 1).w), x -> x.i))"
    ).alias("_places"))
    return repeated.select(*kept, *measures, F.expr(
        f"coalesce(aggregate(transform(_places, (p, j) -> least({WINDOW}, coalesce(get(_places, j + 1) - p, {WINDOW}))), "
        "0L, (a, x) -> a + x), 0L)").alias("n_repeat_words"))


def votes() -> Column:
    """The votes on a measured text, one letter a rule: g(ood), b(ad) or - for none."""
    return F.concat(*[F.expr(f"CASE WHEN {bad} THEN 'b' WHEN {good} THEN 'g' ELSE '-' END") for bad, good in RULES.values()])


def failed() -> Column:
    """Whether a measured text breaks a plain limit."""
    return F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")


def estimate(counts: dict[str, int], steps: int = 100) -> tuple[float, list[dict[str, float]]]:
    """Fit the share of good texts and each rule's votes on both kinds to the counts of vote combinations.

    Returns log-odds: of a text without votes, and what each rule's vote adds; abstaining adds nothing.
    """
    good = {v: 0.001 if "b" in v else 0.999 for v in counts}
    total, before = sum(counts.values()), -1.0
    share, added = 0.0, [dict.fromkeys("gb-", 0.0) for _ in RULES]
    for _ in range(steps if total else 0):
        ones = sum(n * good[v] for v, n in counts.items())
        # a text without votes against it stays, however bad the rest of the corpus
        share = max(0.0, math.log((ones + 1) / (total - ones + 1)))
        for rule, adds in enumerate(added):
            for vote in "gb":
                for_it = sum(n * good[v] for v, n in counts.items() if v[rule] == vote)
                against = sum(n * (1 - good[v]) for v, n in counts.items() if v[rule] == vote)
                if vote == "b":
                    prior = TRUST * (for_it + against)
                    for_it, against = for_it + (1 - PRECISION) * prior, against + PRECISION * prior
                adds[vote] = math.log((for_it + 1) / (ones + 3)) - math.log((against + 1) / (total - ones + 3))
            # a rule is better than chance: its votes never speak for the other side
            adds["g"], adds["b"] = min(max(adds["g"], 0.0), MOST_FOR), min(adds["b"], 0.0)
        for v in counts:
            odds = share + sum(a[x] for a, x in zip(added, v))
            good[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        if abs(ones - before) < 1e-6 * total:
            break
        before = ones
    return share, added


def judge(measured: DataFrame) -> DataFrame:
    """Add p_good (the probability that a text is good), base_failed and kept to texts that carry their
    ``votes`` and ``base_failed``; ``measured`` should be stored, since it is read twice."""
    counts = {r["votes"]: r["count"] for r in measured.groupBy("votes").count().collect()}  # 3 votes to the power of rules
    share, added = estimate(counts)
    odds = F.lit(share)
    for place, adds in enumerate(added):
        vote = F.substring("votes", place + 1, 1)
        odds = odds + F.when(vote == "g", adds["g"]).when(vote == "b", adds["b"]).otherwise(adds["-"])
    return (measured.withColumn("p_good", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is judged good, with all their columns, whatever these are called."""
    wrapped = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"))
    measured = measure(wrapped, "_text").select("_row", votes().alias("votes"), failed().alias("base_failed"))
    return judge(stored(measured, "votes")).where("kept").select("_row.*")
