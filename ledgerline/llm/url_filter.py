"""URL filtering by rules, and by the likelihood ratio of two character models.

Rules name a host and the start of a path; the longest that fits decides.
URLs that no rule fits are judged by two smoothed variable-order Markov
models, one of accepted and one of rejected URLs: the difference of their
log-likelihoods per byte is compared with a cut calibrated on URLs that the
models did not learn from.  The models read the whole URL, query and fragment
included.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_model import CodeValues, code_logs, common_sums, count_codes
from ledgerline.llm.work import Workspace

#: Words whose presence in a host name marks a URL as rejected when the models are trained.
UNWANTED_HOST_WORDS = ("adult", "bets", "casino", "pills", "porn", "spam", "xxx")
CALIBRATION_SHARE = 5
BINS = 400


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The text and verdict of the longest of ``(rule, verdict)`` that fits, else null.

    A rule such as ``example.org/en/`` fits its host and all subdomains, when
    the path starts with what follows the host.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _urls(values: list[bytes | None]) -> list[bytes]:
    return [(v or b"").translate(None, b"\r\n") for v in values]


def _cut(sums: list[tuple[int, bool, int]]) -> float:
    """The ratio that best separates rejected from accepted URLs, given counts per ratio bin."""
    counts = np.zeros((2, BINS + 1))
    for bin_, accepted, count in sums:
        counts[int(accepted), bin_] += count
    if not counts.sum(axis=1).all():
        return -np.inf if counts[1].any() or not counts.any() else np.inf
    shares = np.cumsum(counts / counts.sum(axis=1, keepdims=True), axis=1)
    best = np.flatnonzero(np.isclose(shares[0] - shares[1], (shares[0] - shares[1]).max()))
    return ((best[0] + best[-1]) / 2 + 1 - BINS / 2) / (BINS / 4)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id",
               url_col: str = "url", unwanted: Sequence[str] = UNWANTED_HOST_WORDS) -> DataFrame:
    """Per row: ``id_col, host, path, rule, verdict, ratio``.

    ``verdict`` is ``allow`` or ``block``: the longest fitting rule's, else
    block where ``ratio`` lies under the calibrated cut.  The models learn
    from all URLs but for one in five kept for calibration: those that a rule
    blocks or whose host holds an ``unwanted`` word count as rejected.
    With only one kind to learn from, that kind's verdict holds.  A null URL
    has an empty host and path.  Ids may be null or repeat.
    """
    work = Workspace(pages.sparkSession, "url-filter")
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumn("rule", rule).withColumn("decided", verdict)
    word = F.lit(False)
    for w in unwanted:
        word = word | F.col("host").contains(w)
    accepted = ~word & F.coalesce(F.col("decided") == "allow", F.lit(True))
    body = F.coalesce("url", F.lit("")).cast("binary")
    rows = rows.withColumn("accepted", accepted).withColumn("body", body).withColumn(
        "calibrates", F.crc32(body) % CALIBRATION_SHARE == 0)
    kind = F.when(F.col("calibrates"), 2).when(F.col("accepted"), 0).otherwise(1)
    codes = work.save(count_codes(rows.select("body", kind.alias("kind")), _urls, 2), "codes")
    values = CodeValues(work.save(code_logs(codes, (1, -1)), "logs"))
    common = values.common
    added = [pa.field("row", pa.int64()), pa.field("sum", pa.float64()), pa.field("size", pa.int64()),
             pa.field("codes", pa.list_(pa.int64()))]

    def run(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            urls = _urls(batch.column(batch.schema.get_field_index("body")).to_pylist())
            sums, others = common_sums(common.value, urls)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(range(row, row + len(urls)), pa.int64()), pa.array(sums),
                 pa.array([len(u) + 1 for u in urls], pa.int64()), others], schema=pa.schema([*batch.schema, *added]))
            row += len(urls)

    rows = rows.drop("url")
    fields = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    summed = work.save(rows.mapInArrow(run, fields + ", row long, sum double, size long, codes array<long>"), "summed")
    ratio = (F.col("sum") + F.coalesce("rest", F.lit(0.0))) / F.col("size")
    scored = work.save(summed.drop("codes", "body").join(values.rest(summed), "row", "left").withColumn("ratio", ratio), "scored")
    bin_ = F.greatest(F.lit(0), F.least(F.lit(BINS), F.floor(F.col("ratio") * (BINS / 4) + BINS / 2))).cast("int")
    sums = (scored.where("calibrates").groupBy(bin_.alias("bin"), "accepted").count())
    cut = _cut([tuple(r) for r in sums.collect()])
    judged = F.when(F.col("ratio") < cut, "block").otherwise("allow")
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule",
                         F.coalesce("decided", judged).alias("verdict"), "ratio")
