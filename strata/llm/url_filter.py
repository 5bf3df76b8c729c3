"""Allow or block web addresses by listed rules and by the reputation of their hosts.

Pages whose outcome is known give every host a share of bad pages.  Few pages say
little about a host, so its share is drawn towards that of its registered domain,
the domain's towards that of its suffix, and the suffix's towards that of all
pages: each level is the beta prior of the one below it.  How strong a prior is
follows from how much the groups of its level differ.  A host is blocked only
when even the lower bound of its share is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table
from strata.sources.workspace import stored

BAD_SHARE = 0.5  #: a host is blocked when its share of bad pages lies above this
CERTAINTY = 0.95  #: with at least this probability
PRIOR_PAGES = (1.0, 1000.0)  #: least and most pages that a prior counts for

#: Suffixes of two labels under which registries sell domains; any other last label is a suffix itself.
TWO_LABEL_SUFFIXES = (
    "ac.uk", "co.il", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.hk", "com.mx",
    "com.sg", "com.tr", "com.tw", "com.ua", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk",
)

#: Verdict, host and start of the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    part = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(part[0], upper, lower), part[1]


def _levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, without user and port; an IP address is its own domain."""
    labels = F.split(F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", ""), r"\.")
    name = F.array_join(labels, ".")
    width = F.when(F.array_join(F.slice(labels, -2, 2), ".").isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
    last = [F.when(F.size(labels) > n, F.array_join(F.slice(labels, -n, n), ".")).otherwise(name) for n in (1, 2, 3)]
    number = name.rlike(r"^[\d.]+$|^\[")
    domain = F.when(number, name).when(width == 2, last[2]).otherwise(last[1])
    return domain, F.when(number, F.lit("")).when(width == 2, last[1]).otherwise(last[0])


def _prior_pages(groups: DataFrame) -> float:
    """Pages that the level's prior counts for, by the method of moments.

    ``groups`` has the bad pages, all pages and the expected share of each group.
    The more the shares vary beyond chance, the less the level above them says.
    """
    spread = F.col("expected") * (1 - F.col("expected"))
    sums = groups.where("pages > 1").agg(
        F.sum(F.pow(F.col("bad") - F.col("pages") * F.col("expected"), 2) - F.col("pages") * spread).alias("excess"),
        F.sum(F.col("pages") * (F.col("pages") - 1) * spread).alias("most"),
    )
    row = sums.first()
    if not row.most:
        return PRIOR_PAGES[0]
    alike = max(row.excess / row.most, 1e-9)  # correlation of two pages of one group
    return float(min(max(1 / alike - 1, PRIOR_PAGES[0]), PRIOR_PAGES[1]))


def host_reputation(hosts: DataFrame, bad_share: float = BAD_SHARE, certainty: float = CERTAINTY) -> DataFrame:
    """The share of bad pages of every host, and whether to block it.

    ``hosts`` has one row per ``host`` with its labelled ``pages`` and the ``bad``
    ones among them, which may be 0.  Adds ``domain``, ``suffix``, ``share`` (mean
    of the posterior distribution), ``share_bound`` (the true share lies above it
    with the given certainty, whatever the distribution's shape) and ``blocked``.
    Without any labelled page no host is blocked.
    """
    domain, suffix = _levels(F.col("host"))
    placed = hosts.select("host", "pages", "bad", domain.alias("domain"), suffix.alias("suffix"))
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    domains = stored(placed.groupBy("suffix", "domain").agg(*sums), "url_filter")
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = domains.agg(*sums).first()
    overall = ((total.bad or 0) + 1) / ((total.pages or 0) + 2)

    def shrunk(groups: DataFrame) -> tuple[DataFrame, Column, Column]:
        """The groups with the parameters of their posterior beta distributions."""
        strength = _prior_pages(groups)
        return groups, strength * F.col("expected") + F.col("bad"), strength * (1 - F.col("expected")) + F.col("pages") - F.col("bad")

    def below(groups: DataFrame, keys: list[str], children: DataFrame) -> DataFrame:
        """The children, each expecting the share of the group that holds it."""
        groups, a, b = shrunk(groups)
        return children.join(stored(groups.select(*keys, (a / (a + b)).alias("expected")), "url_filter"), keys)

    level = below(suffixes.withColumn("expected", F.lit(overall)), ["suffix"], domains)
    level, a, b = shrunk(below(level, ["suffix", "domain"], placed))
    share, deviation = a / (a + b), F.sqrt(a * b / (a + b + 1)) / (a + b)
    # one-sided Chebyshev inequality
    bound = F.greatest(F.lit(0.0), share - deviation * (certainty / (1 - certainty)) ** 0.5)
    return level.select("host", "domain", "suffix", "pages", "bad", share.alias("share"), bound.alias("share_bound"), (bound > bad_share).alias("blocked"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Whether to keep each page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share``.

    ``pages`` has ``page_id`` and ``url``, ``outcomes`` has ``page_id`` and ``bad``
    (boolean) for the pages whose outcome is known.  A rule ``(verdict, host,
    path)`` holds for its host, all hosts below it and all paths that start with
    its own; the longest one decides.  Other pages are judged by ``bad_share``,
    the reputation of their host.

    Every row of ``pages`` gives one row.  Urls that are null or have no ``://``
    have an empty host and path and share one reputation.  Outcomes that are null
    or of unknown pages don't count; a page with several counts as bad if one is.
    """
    host, path = address_parts(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = outcomes.groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    hosts = stored(
        placed.join(known, "page_id", "left").groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")), "url_filter"
    )

    listed = hosts.sparkSession.createDataFrame(list(rules), "verdict string, rule_host string, rule_path string")
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"), F.concat("rule_host", "rule_path").alias("rule"), "verdict", "rule_path"
    )
    ruled = (
        hosts.select("host", F.explode(above).alias("rule_host")).join(listed, "rule_host").groupBy("host").agg(F.collect_list(rule).alias("rules"))
    )
    # one stored row per host: a host with very many pages is split beside it
    judged = stored(host_reputation(hosts).select("host", "share", "blocked").join(ruled, "host", "left"), "url_filter")
    chosen = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["rule_path"])))
    return (
        placed.join(judged, "host", "left")
        .withColumn("chosen", chosen)
        .select(
            "page_id",
            "host",
            "path",
            "chosen.rule",
            F.coalesce("chosen.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
            F.col("share").alias("bad_share"),
        )
    )


def shown_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id`` and ``bad`` of the pages that show a labelled document.

    A page's heading is the beginning of its document's first line.  A document
    is bad when it is labelled toxic or of low quality; where several documents
    begin alike, most of them decide.
    """
    heading = F.regexp_extract("html", "<h1>([^<]*)", 1)
    for name, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&#39;", "'"), ("&amp;", "&")):
        heading = F.replace(heading, F.lit(name), F.lit(sign))
    opening = F.trim(F.substring(F.substring_index("text", "\n", 1), 1, 60))
    bad = ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")
    known = labels.select("doc_id", bad.alias("bad")).where("bad is not null").join(docs.select("doc_id", opening.alias("opening")), "doc_id")
    begins = stored(known.where("opening <> ''").groupBy("opening").agg((F.avg("bad") > 0.5).alias("bad")), "url_filter")
    return pages.select("page_id", F.trim(heading).alias("opening")).join(begins, "opening").select("page_id", "bad")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page, by the listed rules and the reputation of hosts."""
    pages = read_table(spark, root, "pages")
    return judge_pages(pages, shown_outcomes(pages, read_table(spark, root, "documents"), read_table(spark, root, "labels")))
