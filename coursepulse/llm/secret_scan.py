"""Secrets in texts, scanned once per distinct content and rule version.

A ledger addresses each historical version of a text by its hash.  A run scans
only pairs of content and rule version that no earlier run has seen, and findings
are joined back to every path that ever held the content.  ``update_ledger`` keeps
the ledger in a folder, where the next run finds it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursepulse.llm.tables import stored
from coursepulse.sources.tables import read_if_there


@dataclass(frozen=True)
class Rule:
    """Spans that match ``pattern`` and whose ``group`` has at least ``least`` characters.

    Raise ``version`` when a rule changes: its old findings no longer count.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGNMENT, group=2, least=12),
    Rule("access", "AKIA[A-Z0-9]+", least=18),
    Rule("hex", "[0-9a-f]{16,}"),
)
LEDGER_KEY = "coursepulse.secrets.ledger"  # session setting: the folder that keeps the ledger between runs
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


@dataclass
class Ledger:
    """``versions`` (path, blob), ``scanned`` (blob, kind, version) and ``findings`` (also start, end).

    ``latest`` holds the versions that the last run was given.
    """

    versions: DataFrame
    scanned: DataFrame
    findings: DataFrame
    rules: Sequence[Rule] = field(default=RULES)
    latest: DataFrame | None = None

    def joined(self, earlier: Ledger) -> Ledger:
        return Ledger(
            self.versions.unionByName(earlier.versions).distinct(),
            self.scanned.unionByName(earlier.scanned),
            self.findings.unionByName(earlier.findings).distinct(),
            self.rules,
            self.latest,
        )


def _matches(text: Column, rule: Rule) -> Column:
    """(before, length, counted) of each match: characters since the last one, its own, and the tested group's."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    counted = whole if rule.group == 0 else F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    merged = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(whole)).alias("before"), whole.alias("length"), counted.alias("counted"))
    return F.when(text.rlike(rule.pattern), merged)


def scan_versions(texts: DataFrame, rules: Sequence[Rule] = RULES, earlier: Ledger | None = None) -> Ledger:
    """The ledger after adding ``texts`` (``path, text``; further columns are ignored).

    NULL texts count as empty.  Repeated rows and texts equal to ones seen before add
    paths but are not scanned again; rows without path are scanned under a NULL path.
    Positions count code points from 0, end exclusive.
    """
    found = _new_entries(texts, rules, earlier)
    return found if earlier is None else found.joined(earlier)


def _new_entries(texts: DataFrame, rules: Sequence[Rule], earlier: Ledger | None) -> Ledger:
    """What ``texts`` add to the earlier ledger: their versions, and scans and findings of unseen pairs."""
    hashed = texts.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    versions = stored(hashed.select("path", "blob").distinct(), "secret-versions")

    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    pairs = versions.groupBy("blob").agg(F.min(F.struct("path")).alias("one")).select("blob", "one.path", F.explode(current).alias("r"))
    pairs = pairs.select("blob", "path", "r.kind", "r.version")
    if earlier is not None:
        pairs = pairs.join(earlier.scanned, ["blob", "kind", "version"], "left_anti")
    unseen = stored(pairs.groupBy("blob", "path").agg(F.collect_set("kind").alias("kinds")), "secret-unseen")

    # One text per unseen content, from the path chosen for it.
    todo = unseen.select(F.col("blob").alias("_blob"), F.col("path").alias("_path"), "kinds")
    chosen = hashed.join(todo, (F.col("blob") == F.col("_blob")) & F.col("path").eqNullSafe(F.col("_path")))
    per_rule = F.array(
        *[
            F.struct(
                F.lit(r.kind).alias("kind"),
                F.lit(r.version).alias("version"),
                F.lit(r.least).alias("least"),
                F.when(F.array_contains("kinds", r.kind), _matches(F.col("text"), r)).alias("matches"),
            )
            for r in rules
        ]
    )
    hits = chosen.select("blob", F.explode(F.filter(per_rule, lambda r: r["matches"].isNotNull())).alias("r"))
    hits = hits.select("blob", "r.kind", "r.version", "r.least", F.posexplode("r.matches").alias("at", "m")).distinct()
    through = F.sum(F.col("m.before") + F.col("m.length")).over(Window.partitionBy("blob", "kind").orderBy("at"))
    placed = hits.withColumn("end", through).where("m.counted >= least")
    findings = placed.select("blob", "kind", "version", (F.col("end") - F.col("m.length")).alias("start"), "end")

    versions_of = F.create_map(*[x for r in rules for x in (F.lit(r.kind), F.lit(r.version))])
    scanned = unseen.select("blob", F.explode("kinds").alias("kind")).withColumn("version", versions_of[F.col("kind")])
    return Ledger(versions, stored(scanned, "secret-scanned"), stored(findings, "secret-findings"), rules, versions)


def open_ledger(spark: SparkSession, folder: str, path_type: str = "string", rules: Sequence[Rule] = RULES) -> Ledger:
    """The ledger kept in ``folder``, empty if there is none yet; ``path_type`` is the type of its paths."""
    schemas = {
        "versions": f"path {path_type}, blob string",
        "scanned": "blob string, kind string, version int",
        "findings": "blob string, kind string, version int, start long, end long",
    }
    tables = {}
    for name, ddl in schemas.items():
        schema = StructType.fromDDL(ddl)
        table = read_if_there(spark, f"{folder.rstrip('/')}/{name}", schema)
        tables[name] = spark.createDataFrame([], schema) if table is None else table.distinct()
    return Ledger(**tables, rules=rules)


def update_ledger(texts: DataFrame, folder: str, rules: Sequence[Rule] = RULES) -> Ledger:
    """``scan_versions`` on top of the ledger kept in ``folder``, which grows by what is new.

    Scans are noted after their findings are written, so a run that stops half-way costs
    a repeated scan and loses no finding.  One run at a time may update a ledger.
    """
    spark, path_type = texts.sparkSession, texts.schema["path"].dataType.simpleString()
    earlier = open_ledger(spark, folder, path_type, rules)
    new = _new_entries(texts, rules, earlier)
    for name, rows in (("versions", new.versions.subtract(earlier.versions)), ("findings", new.findings), ("scanned", new.scanned)):
        rows.write.mode("append").parquet(f"{folder.rstrip('/')}/{name}")
    return replace(open_ledger(spark, folder, path_type, rules), latest=new.versions)


def findings_by_path(ledger: Ledger, versions: DataFrame | None = None) -> DataFrame:
    """``path, blob, spans`` for every version of every path, or for the given ``versions`` (such as the latest).

    ``spans`` lists (start, rank, end) in order, where ``rank`` is the rule's place
    in the ledger's rules; it is empty where the current rules find nothing.
    """
    ranks = F.create_map(*[x for i, r in enumerate(ledger.rules) for x in (F.lit(f"{r.kind}:{r.version}"), F.lit(i))])
    ranked = ledger.findings.withColumn("rank", ranks[F.concat_ws(":", "kind", "version")]).where("rank IS NOT NULL")
    spans = ranked.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint>>")
    return (ledger.versions if versions is None else versions).join(spans, "blob", "left").select("path", "blob", F.coalesce("spans", none).alias("spans"))
