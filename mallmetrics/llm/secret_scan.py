"""Finding secrets in text through a trigram index.

From each rule's pattern follows which three-letter strings a match must
contain.  An index lists the documents that hold each of those trigrams;
intersecting its lists leaves few candidates, and only these are searched with
the pattern.  Patterns without a certain trigram are searched for everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser as pattern_parser

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallmetrics.llm.tables import corpus_table, joined_by_text, kept_table

#: More alternative literals than this are treated as no literal.
MOST_LITERALS = 64


@dataclass(frozen=True)
class Rule:
    """A pattern for Java and Python alike; `value` is the group that must have `least` characters."""
    kind: str
    pattern: str
    value: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Well-known token formats beyond the base rules.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Trigrams, in lower case, that each match of `pattern` contains.

    All clauses must hold; a clause holds if all trigrams of one of its sets are
    there.  No clause: nothing is certain."""
    clauses: list[set[str]] = []

    def literals(items) -> set[str]:
        """What `items` can begin to end with, as far as it is literal; longer certain strings go to clauses."""
        now = {""}
        for op, arg in items:
            name = str(op)
            if name == "LITERAL":
                more = {chr(arg).lower()}
            elif name == "SUBPATTERN":
                more = alternatives([arg[-1]])
            elif name == "BRANCH":
                more = alternatives(arg[1])
            elif name == "MAX_REPEAT" and arg[1] == 1 and arg[0] == 0:
                more = alternatives([arg[2]]) | {""} if only_literals(arg[2]) else None
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
                more = {chr(c).lower() for _, c in arg}
            else:
                more = None
            if more is None or len(now) * len(more) > MOST_LITERALS:
                clauses.append(now)
                now = {""}
            else:
                now = {a + b for a, b in product(now, more)}
        return now

    def only_literals(items) -> bool:
        return all(str(op) == "LITERAL" or str(op) == "IN" and all(str(o) == "LITERAL" for o, _ in arg) for op, arg in items)

    def alternatives(branches) -> set[str] | None:
        if any(not fixed(b) for b in branches):
            return None
        return set().union(*(literals(b) for b in branches))

    def fixed(items) -> bool:
        return all(str(op) in ("LITERAL", "IN") and only_literals([(op, arg)])
                   or str(op) == "MAX_REPEAT" and arg[:2] == (0, 1) and only_literals(arg[2])
                   or str(op) == "SUBPATTERN" and fixed(arg[-1])
                   or str(op) == "BRANCH" and all(fixed(b) for b in arg[1]) for op, arg in items)

    clauses.append(literals(pattern_parser.parse(pattern)))
    grams = [[{s[i:i + 3] for i in range(len(s) - 2)} for s in clause] for clause in clauses]
    return [[s for s in clause if not any(t < s for t in clause)] for clause in grams if all(clause)]


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The documents that hold each of `trigrams` in either letter case: trigram, doc_id, text_key."""
    texts = _identified(docs).withColumn("text", F.lower("text"))
    there = F.filter(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]), lambda t: t.isNotNull())
    return texts.select(F.explode(there).alias("trigram"), "doc_id", "text_key")


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents that can match a rule by their trigrams: doc_id, text_key, kinds (array)."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    index = trigram_postings(docs, sorted({t for q in queries.values() for clause in q for s in clause for t in s}))
    lists = index.groupBy("doc_id", "text_key").agg(F.collect_set("trigram").alias("has"))

    def holds(query):
        all_of = lambda grams: F.size(F.array_intersect("has", F.array(*map(F.lit, sorted(grams))))) == len(grams)
        test = F.lit(True)
        for clause in query:
            any_of = F.lit(False)
            for grams in clause:
                any_of = any_of | all_of(grams)
            test = test & any_of
        return test

    kinds = F.filter(F.array(*[F.when(holds(q), F.lit(k)) for k, q in queries.items()]), lambda k: k.isNotNull())
    return lists.select("doc_id", "text_key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _match_of(rule: Rule, order: int):
    return lambda x, nth: F.struct(
        F.lit(rule.kind).alias("kind"), F.lit(order).alias("kind_order"), nth.alias("nth"), x["gap"].alias("gap"),
        x["size"].alias("size"), (x["value"] >= rule.least).alias("long_enough"))


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every match of every rule: doc_id, text_key, kind, kind_order, start, end (code points, end exclusive).

    Matches of one rule do not overlap and are taken from the left; those whose
    value is too short are dropped afterwards.  Equal rows of `docs` share one set of spans."""
    likely = kept_table(candidates(docs, rules), "secret_candidates")
    texts = joined_by_text(_identified(docs), likely)
    found = []
    for order, rule in enumerate(rules):
        certain = bool(trigram_query(rule.pattern))
        # Each match takes the text since the last one along, so that lengths add up to positions.
        pattern = F.lit(rf"(?s)\G(.*?)({rule.pattern})")
        parts = F.arrays_zip(*[F.transform(F.regexp_extract_all("text", pattern, F.lit(g)), F.length).alias(n)
                               for g, n in ((1, "gap"), (2, "size"), (2 + rule.value, "value"))])
        searched = F.array_contains("kinds", rule.kind) if certain else F.col("text").rlike(rule.pattern)
        found.append(F.when(searched, F.transform(parts, _match_of(rule, order))))
    matches = (texts.select("doc_id", "text_key", F.explode(F.array(*found)).alias("of_rule"))
               .select("doc_id", "text_key", F.inline("of_rule")).distinct())
    so_far = Window.partitionBy("doc_id", "text_key", "kind").orderBy("nth")
    return (matches.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).where("long_enough")
            .select("doc_id", "text_key", "kind", "kind_order", (F.col("end") - F.col("size")).alias("start"), "end"))


def scanned_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row for each row of `docs`: doc_id, text_key, spans (array of kind_order, kind, start, end by start and rule).

    Null and empty texts have no spans.  Other columns are not read."""
    spans = secret_spans(docs, rules).groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind_order", "kind", "end"))).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"))
    return joined_by_text(rows, spans)


def with_masked_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`docs` with every secret replaced by its kind in brackets; rows and columns stay as they are."""
    spans = kept_table(secret_spans(docs, rules).groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("secret_spans")), "secret_spans")
    text = docs["text"]
    between = lambda done, span: F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
    masked = F.aggregate(
        spans["secret_spans"], F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, span: F.when(span["start"] < done["at"], F.struct(done["text"].alias("text"), F.greatest(done["at"], span["end"].cast("int")).alias("at")))
        .otherwise(F.struct(F.concat(done["text"], between(done, span), F.lit("["), span["kind"], F.lit("]")).alias("text"), span["end"].cast("int").alias("at"))),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    same = docs["doc_id"].eqNullSafe(spans["doc_id"]) & (F.xxhash64(text) == spans["text_key"])
    return docs.join(spans, same, "left").select(
        *[F.when(spans["text_key"].isNull(), text).otherwise(masked).alias("text") if c == "text" else docs[c] for c in docs.columns])


def documents_with_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts by base kind, and all spans."""
    found = scanned_documents(corpus_table(spark, tables, "documents"))
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind_order:int,kind:string,end:bigint>>"))
    listed = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = found.select("doc_id", spans.alias("spans"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind_order"] < len(BASE_RULES))
    return found.select("doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
