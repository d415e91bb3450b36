"""Secret scan that links the parts of a credential.

Some strings are secrets by themselves: assigned passwords, access key ids,
long hexadecimal runs.  Others only are when their counterparts stand nearby:
a 40-character key beside an access id, a login beside a password, an endpoint
beside both.  All parts are located, and weak ones are reported only if the
complementary parts begin within ``reach`` characters.  That interval join is a
range window over a document's parts, which never builds pairs.  Everything
runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicalake.session import number_rows


@dataclass(frozen=True)
class Part:
    """A kind of string to find.  ``group`` is the piece whose length must be within
    ``shortest`` and ``longest``; ``role`` is its part in a credential.  A text that holds none
    of ``clues`` cannot match; without clues, a long run of letters and digits is needed."""
    kind: str
    pattern: str
    shortest: int
    role: str
    weak: bool = False
    group: int = 0
    longest: int = 1 << 30
    clues: tuple[str, ...] = ()


PARTS = (
    Part("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         6, "secret", group=2, clues=(":", "=")),
    Part("access", r"AKIA[A-Z0-9]+", 20, "identifier", clues=("AKIA",)),
    Part("hex", r"[0-9a-f]{24,}", 24, "secret"),
    Part("key", r"[A-Za-z0-9+/]{40,}", 40, "secret", weak=True, longest=40),
    Part("login", r"""((?i:user(?:name)?|login|client_?id|account))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""",
         3, "identifier", weak=True, group=2, clues=(":", "=")),
    Part("endpoint", r"(?i:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[A-Za-z0-9_.:/@-]+",
         10, "endpoint", weak=True, clues=("://",)),
)


def locate(text: Column, order: int, part: Part) -> Column:
    """The leftmost non-overlapping matches, each with the length of the text since the last one.

    ``\\G`` ties every match to the end of the one before, so the lengths add up
    to positions and a text without further matches is scanned once.
    """
    upto = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{part.pattern})"), F.lit(0))
    possible = F.lit(False)
    for clue in part.clues:
        possible = possible | text.contains(clue)
    if not part.clues:
        possible = text.rlike("[A-Za-z0-9+/]{24}")
    return F.transform(F.when(possible, upto).otherwise(F.array().cast("array<string>")), lambda s: F.struct(
        F.lit(order).alias("kind"), F.length(s).alias("step"),
        F.length(F.regexp_extract(s, part.pattern, 0)).alias("size"),
        F.length(F.regexp_extract(s, part.pattern, part.group)).alias("value")))


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 300) -> DataFrame:
    """``row, id_col, spans`` for every row of ``docs``.

    ``spans`` holds ``start, kind, end, name, weak`` by start and then kind, in code
    points with the end exclusive.  ``row`` tells the rows apart.  Null and
    empty texts have no spans; repeated rows and ids are reported one by one.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return credentials_in(texts, reach).withColumnRenamed("id", id_col)


def credentials_in(texts: DataFrame, reach: int) -> DataFrame:
    """``find_credentials`` for ``row, id, text``, read once."""
    text = F.coalesce("text", F.lit(""))
    found = texts.select("row", "id",
                        F.concat(*[locate(text, i, p) for i, p in enumerate(PARTS)]).alias("found"))
    parts = found.select("row", "id", F.posexplode_outer("found").alias("place", "part")).select("row", "id", "place", "part.*")

    by_kind = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    limits = [F.when(F.col("kind") == i, F.col("value").between(p.shortest, p.longest)) for i, p in enumerate(PARTS)]
    spans = (parts.withColumn("end", F.sum("step").over(by_kind)).withColumn("start", F.col("end") - F.col("size"))
             .withColumn("valid", F.coalesce(*limits, F.lit(False))))

    near = Window.partitionBy("row").orderBy("start").rangeBetween(-reach, reach)
    def role_near(role: str) -> Column:
        kinds = [i for i, p in enumerate(PARTS) if p.role == role]
        return F.max(F.col("valid") & F.col("kind").isin(*kinds)).over(near)

    needs = {"secret": ["identifier"], "identifier": ["secret"], "endpoint": ["secret", "identifier"]}
    spans = spans.withColumns({f"near_{role}": role_near(role) for role in needs})
    reported = F.lit(False)
    for i, p in enumerate(PARTS):
        joined = F.lit(True)
        for role in needs[p.role] if p.weak else []:
            joined = joined & F.col(f"near_{role}")
        reported = reported | ((F.col("kind") == i) & joined)
    names, weak = F.array(*[F.lit(p.kind) for p in PARTS]), F.array(*[F.lit(p.weak) for p in PARTS])
    span = F.when(F.col("valid") & reported, F.struct(
        "start", "kind", "end", names[F.col("kind")].alias("name"), weak[F.col("kind")].alias("weak")))
    return (spans.groupBy("row", "id")
            .agg(F.array_sort(F.collect_list(span)).alias("spans")))


def redact_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "<secret>",
                       reach: int = 300) -> DataFrame:
    """``docs`` with every reported span replaced by ``mask``; overlapping spans share one."""
    rows = number_rows(docs)
    reset = Window.partitionBy("row").orderBy("span.start", "span.end")
    texts = rows.select("row", F.col(f"doc.`{id_col}`").alias("id"), F.col(f"doc.`{text_col}`").alias("text"))
    spans = (credentials_in(texts, reach).select("row", F.explode("spans").alias("span"))
             .withColumn("before", F.coalesce(F.max("span.end").over(
                 reset.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    # the text kept in front of each span, if any
    gaps = (spans.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("span.start") >= F.col("before"), F.struct(
            F.col("before").alias("from"), (F.col("span.start") - F.col("before")).alias("size"))))).alias("gaps"),
        F.max("span.end").alias("last")))
    text = F.col(f"doc.`{text_col}`")
    pieces = F.transform("gaps", lambda g: F.substring(text, (g["from"] + 1).cast("int"), g["size"].cast("int")))
    masked = F.concat(F.array_join(pieces, mask), F.lit(mask), F.substring(text, (F.col("last") + 1).cast("int"),
                                                                          F.length(text)))
    cleaned = F.when(F.col("gaps").isNull(), text).otherwise(masked)
    return (rows.join(gaps, "row", "left")
            .select(*[cleaned.alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns]))
