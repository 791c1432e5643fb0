"""URL filter: rules first, then a character language-model ratio.

URLs that a rule covers train two Markov models of variable order, one for
accepted and one for rejected URLs.  Each predicts a character from the
longest run of characters before it that the training URLs hold often enough,
and falls back on shorter runs as far as the longer one was rarely seen.  Any
other URL gets the mean log-likelihood difference per character, held against
a threshold calibrated on URLs kept out of training.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.joins import computed
from jobscope.session import stored, use_checkpoint_root
from jobscope.sources.tables import read_table

#: The longest context, in characters.
ORDER = 5
#: A context counts as known once the training URLs hold it so often.
LEAST_SEEN = 10
#: Without any evidence, a character has the probability 1 / SYMBOLS.
SYMBOLS = 128
_START, _END = "\x02", "\x03"
#: One of so many labelled URLs is kept out of training for the calibration.
FOLDS = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``prefix`` is a host, which covers its subdomains, and the start of a path."""

    verdict: str
    prefix: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a URL; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Prefix and verdict of the longest rule that covers the URL, else nulls."""
    prefix, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        domain, slash, start = rule.prefix.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        prefix, verdict = F.when(fits, rule.prefix).otherwise(prefix), F.when(fits, rule.verdict).otherwise(verdict)
    return prefix, verdict


def _windows(url: Column, first: int) -> Column:
    """For each character and the end: it and the :data:`ORDER` characters before.

    Window 0 comes before the first character and holds start marks only.
    A-Z are lower-cased.
    """
    letters = F.filter(F.split(F.translate(url, _UPPER, _LOWER), ""), lambda c: c != "")
    padded = F.concat(F.array_repeat(F.lit(_START), ORDER + 1), letters, F.array(F.lit(_END)))

    def cut(row: Column) -> Column:
        return F.transform(F.sequence(F.lit(first), F.size(row) - ORDER - 1), lambda at: F.concat(*[F.get(row, at + i) for i in range(ORDER + 1)]))

    # As a lambda's argument the padded URL is computed once, not for every character.
    return F.transform(F.array(padded), cut)[0]


def _endings(window: Column) -> list[Column]:
    """The last character of a window, the last two, and so on."""
    return [F.substring(window, -n, n) for n in range(1, ORDER + 2)]


def fit_weights(labelled: DataFrame) -> DataFrame:
    """``weight`` of every known run of characters, by its hash ``run``.

    ``labelled`` has ``url`` and a boolean ``accepted``.  With N(x) the count
    of x and T(h) the number of different characters seen after the context h,
    P(c|h) = (N(hc) + T(h) P(c|h')) / (N(h) + T(h)), where h' is h without its
    first character.  The log-likelihood difference of a URL is then a sum over
    the runs in it: hc adds what it changes against h'c, and h what any
    character unseen after it changes.  Characters that no training URL holds
    change nothing.  More URLs make more contexts known.
    """
    kinds = {"yes": F.col("accepted"), "no": ~F.col("accepted")}
    windows = labelled.select("accepted", F.explode(_windows(F.col("url"), 1)).alias("window"))
    windows = windows.groupBy("window").agg(*[F.count_if(is_kind).alias(kind) for kind, is_kind in kinds.items()])
    runs = windows.select("yes", "no", F.explode(F.array(*_endings(F.col("window")))).alias("run"))
    runs = runs.groupBy("run").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    runs = stored(runs.withColumn("context", F.substr("run", F.lit(1), F.length("run") - 1)))
    contexts = runs.groupBy("context").agg(
        *[F.sum(kind).alias(f"all_{kind}") for kind in kinds],
        *[F.greatest(F.count_if(F.col(kind) > 0), F.lit(1)).alias(f"kinds_{kind}") for kind in kinds],
    )
    contexts = contexts.where(F.col("all_yes") + F.col("all_no") >= LEAST_SEEN)
    unseen = {kind: F.col(f"kinds_{kind}") / (F.col(f"all_{kind}") + F.col(f"kinds_{kind}")) for kind in kinds}
    contexts = contexts.withColumn("unseen", F.when(F.col("context") == "", 0.0).otherwise(F.log(unseen["yes"]) - F.log(unseen["no"])))
    known = stored(runs.join(contexts, "context"))

    def longer(shorter: Column, counts: Column) -> Column:
        """Probabilities one character of context further on."""
        yes, no = [
            (counts[kind] + counts[f"kinds_{kind}"] * shorter[kind]) / (counts[f"all_{kind}"] + counts[f"kinds_{kind}"]) for kind in kinds
        ]
        change = F.log(yes) - F.log(no) - F.log(shorter["yes"]) + F.log(shorter["no"]) - counts["unseen"]
        return F.struct(yes.alias("yes"), no.alias("no"), change.alias("change"))

    # A known run's endings are known too, so each run meets one row per character of it.
    endings = known.select(F.col("run").alias("whole"), F.explode(F.array_distinct(F.array(*_endings(F.col("run"))))).alias("run"))
    counts = F.struct(F.length("run").alias("length"), *[f"{name}{kind}" for kind in kinds for name in ("", "all_", "kinds_")], "unseen")
    steps = endings.join(known, "run").groupBy("whole").agg(F.sort_array(F.collect_list(counts)).alias("steps"))
    even = F.struct(F.lit(1 / SYMBOLS).alias("yes"), F.lit(1 / SYMBOLS).alias("no"), F.lit(0.0).alias("change"))
    changes = steps.select(F.col("whole").alias("run"), F.aggregate("steps", even, longer)["change"].alias("weight"))
    weights = changes.union(contexts.where("context != ''").select("context", "unseen"))
    return weights.groupBy(F.xxhash64("run").alias("run")).agg(F.sum("weight").alias("weight"))


def likelihood_differences(urls: DataFrame, weights: DataFrame) -> DataFrame:
    """Distinct values of ``url`` and their mean difference per character.

    It is positive if a URL looks accepted.  With ``weights`` marked for
    broadcast, a URL's mean is formed before anything is shuffled.
    """
    hashes = F.flatten(F.transform(_windows(F.col("url"), 0), lambda w: F.array(*[F.xxhash64(e) for e in _endings(w)])))
    runs = urls.select("url", F.explode(hashes).alias("run")).join(weights, "run", "left")
    # A mean over runs, as copies of a URL repeat them.
    runs_per_character = (ORDER + 1) * (F.length("url") + 2) / (F.length("url") + 1)
    return runs.groupBy("url").agg((F.avg(F.coalesce("weight", F.lit(0.0))) * runs_per_character).alias("difference"))


def judge_urls(df: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score``.

    The longest matching rule decides; otherwise the models do.  ``score`` is
    the log-likelihood difference less the threshold, so the models' own
    verdict is ``allow`` from 0 up.  Without URLs of both kinds to calibrate
    on, the threshold is 0.  A null URL is judged like an empty one.  Columns of
    these names are replaced.  Rules are a short list held in the plan.
    """
    use_checkpoint_root(df.sparkSession)
    host, path = host_and_path(F.col(url))
    df = df.drop(*[c for c in ("host", "path", "rule", "verdict", "score") if c != url])
    judged = df.withColumns({"host": host, "path": path, "__url": F.coalesce(F.col(url), F.lit(""))})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "__ruled": verdict})
    labelled = judged.where("__ruled is not null").select(F.col("__url").alias("url"), (F.col("__ruled") == "allow").alias("accepted"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(FOLDS)) == 0
    weights = computed(fit_weights(labelled.where(~held_out)))
    differences = likelihood_differences(judged.select(F.col("__url").alias("url")), weights).checkpoint()
    scored = labelled.where(held_out).join(differences, "url").groupBy("accepted")
    spread = scored.agg(F.avg("difference").alias("mean"), F.stddev_pop("difference").alias("spread")).collect()
    by_label = {row.accepted: row for row in spread}
    threshold = 0.0
    if len(by_label) == 2:  # as many spreads from one mean as from the other
        yes, no = by_label[True], by_label[False]
        width = yes.spread + no.spread
        threshold = (yes.mean * no.spread + no.mean * yes.spread) / width if width else (yes.mean + no.mean) / 2
    scores = differences.select(F.col("url").alias("__url"), (F.col("difference") - threshold).alias("score"))
    judged = judged.join(scores, "__url", "left")
    own = F.when(F.col("score") >= 0, "allow").otherwise("block")
    return judged.withColumn("verdict", F.coalesce("__ruled", own)).drop("__url", "__ruled")


#: Sites and sections of the crawl with a fixed decision.
CRAWL_RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the URL of every page by :data:`CRAWL_RULES` and the models."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")
