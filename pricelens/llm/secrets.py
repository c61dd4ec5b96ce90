"""Secret scans over a ledger of text versions: every distinct text is scanned once per rule set."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from pricelens.session import materialize, new_work_dir

# Kind, pattern and what a match must have: the least size of a group. Order breaks ties.
RULES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----"), 0, 1),
    ("code_host", re.compile(r"gh[oprsu]_[A-Za-z0-9]{36,}"), 0, 1),
    ("chat", re.compile(r"xox[abprs]-[A-Za-z0-9-]{10,}"), 0, 1),
    ("web_token", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), 0, 1),
]
RULE_VERSION = 1
KINDS = [kind for kind, *_ in RULES]
SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(text: str) -> list[dict]:
    """Spans (code points, end exclusive) of all secrets, by start and then by order of the rules."""
    found = [(m.start(), i, m.end()) for i, (_, pattern, group, least) in enumerate(RULES)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [{"kind": KINDS[i], "start": start, "end": end} for start, i, end in sorted(found)]


def _scan(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([find_secrets(t.as_py()) for t in texts], kind)


def _address() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def scan_versions(spark: SparkSession, versions: DataFrame, ledger: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan the texts that the ledger doesn't know yet.

    `versions` has doc_id (any name for where a text stands) and text; null reads as empty.
    `ledger` is a Parquet folder of blob (SHA-256 of a text), rule_version and spans that grows
    from run to run; a missing one is started, and without a path the run has its own. Returns
    the addresses (doc_id and blob, one row per row of `versions`) and the findings (blob and
    spans) of all blobs that hold a secret. An empty table scans nothing.

    Only unseen pairs of blob and rule version move: one text of each is looked up by its id
    and address, however many copies there are.
    """
    ledger = ledger or new_work_dir(spark, "secret-ledger")
    texts = versions.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _address().alias("blob"))
    addresses = materialize(texts.select("doc_id", "blob"), spark, "addresses")
    unseen = addresses.groupBy("blob").agg(F.min("doc_id").alias("first"))
    try:
        known = spark.read.parquet(ledger).where(F.col("rule_version") == RULE_VERSION)
        unseen = unseen.join(known.select("blob"), "blob", "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    unseen = materialize(unseen.withColumnRenamed("blob", "new"), spark, "unseen")
    fresh = texts.join(unseen, (F.col("blob") == F.col("new")) & F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
    (fresh.select("blob", F.lit(RULE_VERSION).alias("rule_version"), arrow_udf(_scan, SPANS)("text").alias("spans"))
     .write.mode("append").parquet(ledger))
    findings = (spark.read.parquet(ledger).where((F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0))
                .groupBy("blob").agg(F.max("spans").alias("spans")))
    return addresses, materialize(findings, spark, "findings")


def secrets_by_document(spark: SparkSession, docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """doc_id and the secrets' spans for every row of `docs`; an empty array where there are none."""
    addresses, findings = scan_versions(spark, docs, ledger)
    return (addresses.join(findings, "blob", "left")
            .select("doc_id", F.coalesce("spans", F.expr(f"cast(array() as {SPANS})")).alias("spans")))


def redact(spark: SparkSession, docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """The same rows and columns, with every secret in `text` replaced by its kind in brackets.

    Findings grow with the corpus, so they always meet the texts in a merge join.
    """
    @arrow_udf("string")
    def cover(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            parts, upto = [], 0
            for s in found or ():
                if s["start"] >= upto:
                    parts += [text[upto:s["start"]], f"[{s['kind']}]"]
                upto = max(upto, s["end"])
            out.append("".join([*parts, text[upto:]]) if found else text)
        return pa.array(out, pa.string())

    _, findings = scan_versions(spark, docs, ledger)
    rows = docs.select(F.struct("*").alias("doc"), _address().alias("blob"))
    return (rows.join(findings.hint("merge"), "blob", "left")
            .select(F.col("doc").withField("text", cover("doc.text", "spans")).alias("doc")).select("doc.*"))


def digest(spans: str, kinds: list[str] | None = None) -> Column:
    """kind:start:end of the spans, comma-joined; of some kinds only if they are named."""
    kept = F.filter(spans, lambda s: s["kind"].isin(kinds)) if kinds else F.col(spans)
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
