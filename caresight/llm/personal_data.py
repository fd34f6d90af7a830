"""Find personal data: fixed forms first, then whatever stands where such data stands.

Emails, network addresses, card and phone numbers have a form that a pattern can describe.  They are the seeds of a
bootstrap: the words around them become contexts, contexts and the identifier-like tokens in them
form a graph with the seeds, and scores pass back and forth along it.  Contexts that almost only hold known data then
give away tokens of unknown form, such as access keys.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm.storage import saved
from caresight.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "other")
#: Every match begins where its run of characters does, and repeats never give characters back, so that the
#: time stays in proportion to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TOKEN = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D]{LEAST})[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
#: A text without this can't match, and looking for it takes next to no time.
NEEDS = {"email": "contains({0}, '@')", "ip": "{0} rlike '[0-9][.][0-9]'", "card": "{0} rlike '[0-9][ -]?[0-9][ -]?[0-9]'", "phone": "contains({0}, '+')"}
VALID = {
    "email": "true",
    "ip": r"forall(split(m.found, '\\.'), p -> length(ltrim('0', p)) <= 3 and int(concat('0', ltrim('0', p))) <= 255)",
    "card": """length(regexp_replace(m.found, '[^0-9]', '')) <= 19 and aggregate(sequence(1, length(regexp_replace(m.found, '[^0-9]', ''))), 0,
        (n, i) -> n + int(substring(regexp_replace(m.found, '[^0-9]', ''), -i, 1)) * (2 - i % 2)
                    - if(i % 2 = 0 and int(substring(regexp_replace(m.found, '[^0-9]', ''), -i, 1)) > 4, 9, 0)) % 10 = 0""",
    "phone": "length(regexp_replace(m.found, '[^0-9]', '')) between 8 and 15",
}
SPANS = "array<struct<kind: int, start: int, end: int>>"


def _matches(text: str, pattern: str, needs: str = "{0} rlike '[0-9]'") -> str:
    """SQL for all matches in order: found (the match), gap (the text between it and the one before), start (code points)."""
    quoted = pattern.replace("\\", "\\\\")
    pairs = f"zip_with(regexp_extract_all({text}, '{quoted}', 0), split({text}, '{quoted}', -1), (f, g) -> named_struct('found', f, 'gap', g))"
    return f"""if({needs.format(text)} and {text} rlike '{quoted}', aggregate(filter({pairs}, m -> m.found is not null),
        named_struct('at', 0, 'all', cast(array() as array<struct<found: string, gap: string, start: int>>)),
        (s, m) -> named_struct('at', s.at + length(m.gap) + length(m.found),
                               'all', concat(s.all, array(named_struct('found', m.found, 'gap', m.gap, 'start', s.at + length(m.gap))))),
        s -> s.all), cast(array() as array<struct<found: string, gap: string, start: int>>))"""


def _last_word(gap: str) -> str:
    return f"lower(substring_index(rtrim({gap}), ' ', -1))"


def _near(gap: str) -> str:
    """SQL for the end of a gap, with spaces for all white space."""
    return f"translate(right({gap}, 64), '\\n\\t\\r', '   ')"


def base_spans(text: str) -> F.Column:
    """Spans of the four fixed kinds, each with its ``value`` and ``context``, the word before it; matches that fail their check are dropped.

    Characters that touch a match, such as a bracket before it or a comma after the one before, are no word.
    """
    near = _near("m.gap")
    own = f"if(m.start > length(m.gap) and length(m.gap) <= 64, substring({near}, length(substring_index({near}, ' ', 1)) + 1), {near})"
    context = _last_word(f"left({own}, length({own}) - length(substring_index({own}, ' ', -1)))")
    found = [f"""transform(filter({_matches(text, PATTERNS[k], NEEDS[k])}, m -> {VALID[k]}), m -> named_struct(
        'kind', {i}, 'start', m.start, 'end', m.start + length(m.found), 'value', m.found, 'context', {context}))""" for i, k in enumerate(KINDS[:4])]
    return F.expr(f"concat({', '.join(found)})")


def _context_scores(tokens: DataFrame, rounds: int) -> DataFrame:
    """Score of each context (the word before a value), from 0 to 1, by passing scores along the graph of contexts and values."""
    edges = saved(tokens.groupBy("context", "value").agg(F.max(F.col("known").cast("int")).alias("seed")), "context-edges")
    seeds = edges.groupBy("value").agg(F.max("seed").alias("seed"))
    edges = saved(edges.drop("seed").join(seeds, "value"), "context-edges")
    score = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        contexts = score.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("trust"), F.sum("seed").alias("seeds"))
        contexts = saved(contexts, "context-scores")
        values = edges.join(contexts, "context").groupBy("value").agg(F.avg("trust").alias("mean"))
        score = edges.join(values, "value").withColumn("score", F.greatest(F.col("seed").cast("double"), "mean"))
    return contexts


def find_personal_data(docs: DataFrame, least_trust: float = 0.6, least_seeds: int = 3, rounds: int = 3, shortest: int = 8) -> DataFrame:
    """Spans of personal data in every text, from rows with ``id`` and ``text``.

    Returns ``id``, ``text_key`` (a hash of the text) and ``spans``: kind (place in KINDS), start and end in code
    points, sorted.  The first four kinds follow from the text alone.  ``other`` is a token of at least ``shortest`` characters
    with a digit, after a word that stands before at least ``least_seeds`` known values and has a score of
    ``least_trust`` or more; it never overlaps a span of a fixed kind.  A null text counts as empty.
    Rows with equal id and text get equal results.  An empty table gives an empty result.
    """
    text = "coalesce(text, '')"
    trimmed = r"regexp_replace(t.found, '^[\\p{Punct}]+|[\\p{Punct}]+$', '')"
    scan = saved(docs.select("id", F.xxhash64("text").alias("text_key"), base_spans(text).alias("found"), F.expr(f"""
        transform(filter({_matches(text, TOKEN.replace("LEAST", str(shortest)))}, t -> length({trimmed}) >= {shortest}), t -> named_struct(
            'value', {trimmed}, 'start', t.start + locate({trimmed}, t.found) - 1,
            'context', {_last_word(_near('t.gap'))}))""").alias("tokens")), "personal-data-scan")
    scan = scan.withColumn("base", F.expr(f"cast(transform(found, f -> struct(f.kind, f.start, f.end)) as {SPANS})"))
    seeds = (scan.select("base", F.explode("found").alias("f")).filter("f.context != ''")
             .filter("not exists(base, b -> b.start < f.end and b.end > f.start and struct(b.start, -b.end, b.kind) < struct(f.start, -f.end, f.kind))"))
    tokens = (scan.select("id", "text_key", "base", F.explode("tokens").alias("t")).select("id", "text_key", "base", "t.*")
              .withColumn("end", F.expr("start + length(value)"))
              .filter("context != '' and not exists(base, b -> b.start < end and b.end > start)"))
    values = seeds.select("f.context", "f.value", F.lit(True).alias("known")).union(tokens.select("context", "value", F.lit(False)))
    contexts = _context_scores(values, rounds).filter(f"trust >= {least_trust} and seeds >= {least_seeds}").select("context")
    more = (tokens.join(contexts, "context").groupBy("id", "text_key")
            .agg(F.collect_set(F.struct(F.lit(4).alias("kind"), "start", "end")).alias("more")).withColumnsRenamed({"id": "_id", "text_key": "_key"}))
    joined = scan.join(more, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    return joined.select("id", "text_key", F.expr(f"array_sort(concat(base, coalesce(more, cast(array() as {SPANS}))))").alias("spans"))


def _joined(spans: str) -> str:
    names = ", ".join(f"'{k}'" for k in KINDS)
    return f"array_join(transform({spans}, s -> concat_ws(':', element_at(array({names}), s.kind + 1), s.start, s.end)), ',')"


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    docs = read_table(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    count = [F.expr(f"size(filter(spans, s -> s.kind = {i}))").cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:4])]
    return find_personal_data(docs).select(F.col("id").alias("doc_id"), *count, F.expr(f"sha2({_joined('filter(spans, s -> s.kind < 4)')}, 256)").alias("base_sha256"),
                                           F.expr(_joined("spans")).alias("spans"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with each span of personal data replaced by its kind in angle brackets; all columns stay."""
    found = find_personal_data(docs.select(F.col("doc_id").alias("id"), "text")).filter("size(spans) > 0").distinct()
    found = found.select(F.col("id").alias("_id"), "text_key", F.expr("array_sort(transform(spans, s -> struct(s.start, s.end, s.kind)))").alias("_spans"))
    names = ", ".join(f"'<{k}>'" for k in KINDS)
    clean = F.expr(f"""aggregate(_spans, named_struct('at', 0, 'out', ''), (r, s) -> if(s.start < r.at, named_struct('at', greatest(r.at, s.end), 'out', r.out),
        named_struct('at', s.end, 'out', concat(r.out, substring(text, r.at + 1, s.start - r.at), element_at(array({names}), s.kind + 1)))),
        r -> concat(r.out, substring(text, r.at + 1)))""")
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["text_key"]), "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), docs["text"]).otherwise(clean)).select(*docs.columns)
