"""Incrementally scan file versions for credentials, scanning each distinct blob once per rule.

The ledger is a Parquet directory that records which rule versions have been applied to each blob
and their findings. Blobs are keyed by the SHA-256 of their text and a rule's version is a digest
of its definition, so renamed files, reverted edits and unchanged rules need no rescan. The ledger
stores offsets only, never the secrets. Scanning uses only native DataFrame expressions.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.columns import text_or_empty
from fleetlens.operators.joins import lookup_join, bloom_filter, unique_column_name
from fleetlens.session import materialize, working_tables
from fleetlens.sources.files import HadoopFileSystem

_SPAN_SCHEMA = "start bigint, end bigint"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings array<struct<rule string, {_SPAN_SCHEMA}>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not produce empty matches. A match is dropped if its capture `group` has fewer
    than `min_length` characters. It still consumes its text, so no other match of the rule starts
    inside it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        return sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus standard formats: PEM keys, JWTs, URL credentials and HTTP bearer tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]...)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
)


def scan_versions(
    versions: DataFrame,
    ledger: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text_col: str = "text",
) -> DataFrame:
    """Update the ledger and return each file version with `findings` in place of its text.

    Other columns, such as a path or revision, are preserved, and an existing `findings` column is
    replaced. A finding has a `kind`, a `start` and an exclusive `end`, as zero-based code point
    offsets. Findings are sorted by start, then by rule order. All rows are returned, including
    duplicates. Null text is treated as empty, and texts are never truncated.
    """
    blob_col = unique_column_name(versions, "blob")
    hashed = versions.withColumn(blob_col, _content_hash(text_col)).drop(
        text_col, "findings"
    )
    hashed = materialize(hashed)
    _scan_new_blobs(
        versions, hashed.select(F.col(blob_col).alias("blob")), ledger, rules, text_col
    )

    findings = materialize(
        _current_findings(read_ledger(versions.sparkSession, ledger), rules)
    )
    empty_findings = F.array().cast(findings.schema["findings"].dataType)
    joined = lookup_join(
        hashed, findings.withColumnRenamed("blob", blob_col), [blob_col]
    )
    return joined.withColumn("findings", F.coalesce("findings", empty_findings)).drop(
        blob_col
    )


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read the ledger: one row per `blob` scan, with the rule versions applied and `findings`."""
    HadoopFileSystem(spark, ledger).make_folder(ledger)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger)


def _content_hash(text_col: str) -> Column:
    return F.unhex(F.sha2(text_or_empty(text_col), 256))


def _scan_new_blobs(
    versions: DataFrame,
    blobs: DataFrame,
    ledger: str,
    rules: Sequence[Rule],
    text_col: str,
) -> None:
    """Scan each distinct blob with the rules not yet applied to it, and append to the ledger.

    A blob's rules and findings are written in one row, so an interrupted run leaves a valid ledger.
    """
    spark = versions.sparkSession
    scanned = read_ledger(spark, ledger).groupBy("blob")
    scanned = scanned.agg(F.flatten(F.collect_set("rules")).alias("seen"))
    current_rules = F.lit([rule.version for rule in rules])
    pending_rules = F.coalesce(
        F.array_except(current_rules, "seen"), current_rules
    ).alias("rules")
    with working_tables(spark):
        pending = (
            blobs.distinct().join(scanned, "blob", "left").select("blob", pending_rules)
        )
        pending = materialize(pending.where(F.size("rules") > 0))
        if not pending.isEmpty():
            texts = versions.select(_content_hash(text_col), text_or_empty(text_col))
            texts = bloom_filter(
                texts.toDF("blob", "text"), pending, "blob"
            ).dropDuplicates(["blob"])
            _scan_blobs(texts.join(pending, "blob"), rules).write.mode(
                "append"
            ).parquet(ledger)


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build ledger rows from (blob, text, rules). End offsets are the running sum of `step`."""
    matches = F.concat(*(_find_matches(rule) for rule in dict.fromkeys(rules)))
    exploded = blobs.select(
        "blob", "rules", F.posexplode_outer(matches).alias("number", "match")
    )
    running_window = Window.partitionBy("blob", "match.rule").orderBy("number")
    exploded = exploded.withColumn("end", F.sum("match.step").over(running_window))
    finding = F.struct(
        "match.rule", (F.col("end") - F.col("match.length")).alias("start"), "end"
    )
    findings = F.collect_list(F.when(F.col("match.passes"), finding))
    return exploded.groupBy("blob", "rules").agg(findings.alias("findings"))


def _find_matches(rule: Rule) -> Column:
    """Return a rule's matches in `text`. `step` is the distance between consecutive match ends."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part: F.struct(
            F.lit(rule.version).alias("rule"),
            (F.length(part["gap"]) + F.length(part["whole"])).alias("step"),
            F.length(part["whole"]).alias("length"),
            (F.length(part["value"]) >= rule.min_length).alias("passes"),
        ),
    )
    rule_applies = F.array_contains("rules", rule.version) & F.col("text").rlike(
        rule.pattern
    )
    return F.when(rule_applies, matches).otherwise(F.array())


def _current_findings(entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the sorted `findings` of the given rules per blob, omitting blobs with none."""
    rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule")
    ).cast("int")
    spans = (
        entries.select("blob", F.inline("findings"))
        .withColumn("rank", rank)
        .where("rank > 0")
    )
    kinds = F.lit([rule.kind for rule in rules])
    findings = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rank", "end"))),
        lambda span: F.struct(
            F.element_at(kinds, span["rank"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return spans.groupBy("blob").agg(findings.alias("findings"))
