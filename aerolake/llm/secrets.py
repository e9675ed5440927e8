"""Secret scans in Spark SQL: fixed patterns, and Markov models of random strings.

Known forms of secrets are found by pattern. Other long strings are judged by
two first-order character models, one learned from secrets and one from ordinary
identifiers: a string whose log-likelihood ratio favours the random model is a
secret. Only DataFrame operations are used; both models together are one small
table of character pairs, which every task receives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.tables import settled

#: Patterns of known secrets. Group ``value`` has to have ``least`` characters.
#: For ``access`` and ``hex`` that is part of the pattern, which finds the same strings.
KNOWN = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Whole strings of 20 characters or more with a digit, for the models to judge.
UNKNOWN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-."
LEAN = 5
WORDS = r"[A-Za-z0-9_-]{6,}"
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _spans(kind: str, rank: int, pattern: str, value: int, least: int) -> Column:
    """Places of all matches: the lengths of what lies between the matches and of the matches add up to them."""
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"""
        if(size({kind}_found) = 0, cast(array() as {SPANS}), aggregate(
            arrays_zip(slice(split(text, '{quoted}', -1), 1, size({kind}_found)), {kind}_found,
                       regexp_extract_all(text, '{quoted}', {value})),
            named_struct('at', 0, 'spans', cast(array() as {SPANS})),
            (done, x) -> named_struct(
                'at', done.at + length(x['0']) + length(x['{kind}_found']),
                'spans', if(length(x['2']) < {least}, done.spans, concat(done.spans, array(named_struct(
                    'start', done.at + length(x['0']), 'rank', {rank}, 'kind', '{kind}',
                    'end', done.at + length(x['0']) + length(x['{kind}_found']), 'value', x['2'])))))).spans)""")


def pattern_spans(docs: DataFrame, patterns: dict[str, tuple[str, int, int]]) -> DataFrame:
    """``doc_id`` and one column per pattern: its matches' spans in characters, end exclusive."""
    rows = docs.select(docs["doc_id"], F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    found = {f"{kind}_found": F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
             for kind, (pattern, _, _) in patterns.items()}
    return rows.withColumns(found).select("doc_id", *(_spans(kind, rank, *patterns[kind]).alias(kind)
                                                      for rank, kind in enumerate(patterns)))


def samples_from_patterns(docs: DataFrame, most: int = 20_000) -> DataFrame:
    """Labelled strings (``value``, ``secret``) of at most ``most`` documents, those with the smallest id hash.

    Strings that a pattern finds are secrets; words outside them are not.
    """
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct()
    docs = docs.join(chosen, "doc_id", "left_semi")
    found = pattern_spans(docs, KNOWN).select(F.explode(F.concat(*KNOWN)).alias("span"))
    rest = F.regexp_replace("text", "|".join(pattern for pattern, _, _ in KNOWN.values()), " ")
    plain = docs.select(F.explode(F.regexp_extract_all(rest, F.lit(WORDS), F.lit(0))).alias("value"))
    return found.select("span.value", F.lit(True).alias("secret")).unionByName(plain.withColumn("secret", F.lit(False)))


def _pairs(value: str) -> Column:
    """Adjacent characters of a string: the pairs from its first character on, then those from its second."""
    return F.concat(*(F.regexp_extract_all(F.substring(value, start, 2**31 - 1), F.lit("(?s).."), F.lit(0)) for start in (1, 2)))


def train_markov_models(samples: DataFrame) -> DataFrame:
    """``pair`` and ``ratio``, the log-likelihood ratio of a character after another, from labelled strings.

    ``samples`` has ``value`` and ``secret``. A character's chance after another
    one leans on its chance anywhere, as if that had been seen ``LEAN`` times.
    """
    pairs = samples.where("length(value) > 1").select("secret", F.explode(_pairs("value")).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count_if("secret").alias("random"), F.count_if(~F.col("secret")).alias("plain"))
    size, at = len(CHARACTERS), F.col("id").cast("int")
    signs = F.lit(CHARACTERS)
    grid = samples.sparkSession.range(size * size).select(
        F.substring(signs, F.floor(at / size).cast("int") + 1, F.lit(1)).alias("first"),
        F.substring(signs, at % size + 1, F.lit(1)).alias("second"))
    grid = grid.withColumn("pair", F.concat("first", "second")).join(counts, "pair", "left").fillna(0)

    def chance(model: str) -> Column:
        after, anywhere, every = (F.sum(model).over(Window.partitionBy(x)) for x in ("first", "second", F.lit(0)))
        return (F.col(model) + LEAN * (anywhere + 1) / (every + size)) / (after + LEAN)

    return grid.select("pair", (F.log(chance("random")) - F.log(chance("plain"))).alias("ratio"))


def secret_spans(docs: DataFrame, models: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Secrets in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``known`` and ``judged``, arrays of spans (``start``,
    ``rank``, ``kind``, ``end``, ``value``) sorted by place. Judged strings have
    a mean log-likelihood ratio per character pair above ``threshold`` in
    ``models`` and touch no known secret.
    Null and empty texts have no spans. ``doc_id`` may be null or repeated;
    other columns are ignored.
    """
    found = pattern_spans(docs, KNOWN | {"random": (UNKNOWN, 0, 20)})
    found = found.select("doc_id", F.array_sort(F.concat(*KNOWN)).alias("known"), F.col("random"))
    free = F.expr("filter(random, x -> not exists(known, y -> x.start < y.end and y.start < x.end))")
    found = settled(found.select("doc_id", "known", free.alias("random")).withColumn("row_id", F.monotonically_increasing_id()))
    spans = found.select("row_id", F.explode("random").alias("span")).select("row_id", "span.start", "span")
    pairs = spans.select("row_id", "start", F.explode(_pairs("span.value")).alias("pair"))
    random = (pairs.join(F.broadcast(models), "pair", "left").groupBy("row_id", "start")
              .agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("mean")).where(F.col("mean") > threshold))
    judged = (spans.join(random, ["row_id", "start"], "left_semi").groupBy("row_id").agg(F.array_sort(F.collect_list("span")).alias("judged")))
    return found.drop("random").join(judged, "row_id", "left").select(
        "doc_id", "known", F.coalesce("judged", F.array().cast(SPANS)).alias("judged"))
