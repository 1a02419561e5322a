"""Secret scanning that correlates the components of a credential, using only built-in Spark functions.

Strong patterns are conclusive on their own. Others, such as a short password, a 40-character base64 string, a
username or a host, are common in clean text. These weak candidates are reported only when a secret appears near
a complementary identifier or endpoint in the same scope. A scope ends at an empty line, a ``---`` line or a
``[section]`` heading.

Scanning is done map-side. Only candidate offsets are shuffled, never the matched values.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.execution import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from skyledger.llm.corpus import (
    deduplicate_by_id,
    select_texts,
    unique_column_name,
    sanitized_text,
    align_columns,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Rule(NamedTuple):
    """A detection regex whose single, trailing group captures the candidate. Matches are leftmost and non-overlapping.

    A candidate of at least ``strong_from`` characters is always reported, and one of at least ``weak_from``
    only when it is linked. A secret links to candidates whose role is in ``completed_by``.
    """

    kind: str
    role: str
    pattern: str
    strong_from: int | None = None
    weak_from: int = 1
    completed_by: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ANY_PART = (IDENTIFIER, ENDPOINT)

RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        8,
        4,
        _ANY_PART,
    ),
    Rule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{12,})", 16),
    Rule("hex", SECRET, r"([0-9a-f]{32,})", 32, completed_by=(IDENTIFIER,)),
    Rule(
        "passphrase",
        SECRET,
        rf"""(?i:p(?:wd|ass(?:phrase)?)|_key){_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
        None,
        4,
        _ANY_PART,
    ),
    Rule(
        "url_password",
        SECRET,
        r"://[^\s/:@]*+:([^\s/@]++)(?=@)",
        completed_by=_ANY_PART,
    ),
    Rule(
        "bare_key",
        SECRET,
        r"(?<![\w+/])([A-Za-z0-9+/]{40})(?![\w+/=])",
        completed_by=(IDENTIFIER,),
    ),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name|_?id)?|login|(?:client|account|app|key)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
    ),
    Rule("url_user", IDENTIFIER, r"://([^\s/:@]++)(?=:[^\s/@]++@)"),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.-]++(?::\d+)?+)(?!://)",
    ),
    Rule("url_host", ENDPOINT, r"://(?:[^\s/@]*+@)?([\w.-]+(?::\d+)?)"),
)

_SCOPE_BREAK = Rule(
    "scope_break", "scope_break", r"(\n)(?=[\t\x20]*+(?:---)?\r?\n|\[[\w\x20.-]++\])"
)
_BYTES_PER_SPAN = 128


def find_credentials(
    documents: DataFrame, max_gap: int = 256, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per span: ``doc_id``, ``kind``, ``role``, ``start``, ``end``, ``strong`` and ``credential``.

    Offsets are zero-based code point positions, and the end is exclusive. Components are linked if they are at most
    ``max_gap`` characters apart. ``credential`` is the start offset of the secret a component belongs to (the
    nearest if there are several), or null for an unlinked span.

    Texts are scanned in full; null and empty texts have no spans. Rows with a null id are dropped, and duplicate
    ids keep the greatest text. Other columns are ignored. Empty input returns no rows.
    """
    return _find_spans(deduplicate_by_id(documents), max_gap, rules).drop(
        "rule", "match_start"
    )


def credential_report(
    documents: DataFrame,
    max_gap: int = 256,
    rules: Sequence[Rule] = RULES,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each ``doc_id`` with an array of its ``spans``, sorted by start offset and then by rule order.

    With ``whole_matches``, a strong span covers the full regex match, such as an assignment including its keyword.
    Links and ``credential`` still use the offsets of the captured value. A clean document has an empty array. Null
    and duplicate rows are handled as in ``find_credentials``.
    """
    documents = deduplicate_by_id(documents)
    spans = _find_spans(documents, max_gap, rules)
    if whole_matches:
        spans = spans.withColumn("start", F.expr("if(strong, match_start, start)"))
    span = F.struct("start", "rule", "end", "kind", "role", "strong", "credential")
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    report = (
        select_texts(documents).select("doc_id").join(spans_by_doc, "doc_id", "left")
    )
    return report.withColumn(
        "spans",
        F.coalesce(F.transform("spans", lambda x: x.dropFields("rule")), F.array()),
    )


def redact_credentials(
    documents: DataFrame,
    marker: str = "[REDACTED]",
    max_gap: int = 256,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Replace each reported span with ``marker``. Overlapping or adjacent spans are merged into one marker.

    Clean texts, null texts and all other columns are unchanged. Ids are handled as in ``find_credentials``.
    """
    documents = deduplicate_by_id(documents)
    # The segments to keep lie between the running maximum end offset and the start of the next span.
    span_window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_end = F.coalesce(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    segments_col = unique_column_name(documents, "kept")
    leading_segments = F.collect_list(
        F.expr(
            "if(start > reach OR reach = 0, struct(reach AS first, start - reach AS size), NULL)"
        )
    )
    tail = F.expr(f"array(struct(max(end) AS first, {2**31 - 1} - max(end) AS size))")
    segments = (
        _find_spans(documents, max_gap, rules)
        .withColumn("reach", max_end)
        .groupBy("doc_id")
    )
    segments, metrics = materialize_with_metrics(
        segments.agg(
            F.concat(F.sort_array(leading_segments), tail).alias(segments_col)
        ),
        pieces=F.sum(F.size(segments_col)),
    )
    joined = documents.join(
        broadcast_if_small(segments, (metrics["pieces"] or 0) * _BYTES_PER_SPAN),
        "doc_id",
        "left",
    )

    def join_segments(chars: Column) -> Column:
        parts = F.transform(
            segments_col,
            lambda seg: F.array_join(F.slice(chars, seg["first"] + 1, seg["size"]), ""),
        )
        return F.array_join(parts, marker)

    # Slice a character array because substring scans from the start of the text, which is quadratic for many segments.
    redacted = F.transform(F.array(F.split(sanitized_text(), "")), join_segments)[0]
    return align_columns(
        documents, joined.withColumn("text", F.nvl2(segments_col, redacted, "text"))
    )


def _find_spans(documents: DataFrame, max_gap: int, rules: Sequence[Rule]) -> DataFrame:
    if max_gap < 1:
        raise ValueError(f"The gap must be at least 1, not {max_gap}")
    candidates = materialize(_candidates(select_texts(documents), rules))
    joined = candidates.join(
        _link_candidates(candidates, max_gap), ["doc_id", "rule", "start"], "left"
    )
    return joined.filter("strong OR credential IS NOT NULL").select(
        "doc_id",
        "rule",
        "kind",
        "role",
        "start",
        "end",
        "strong",
        "credential",
        "match_start",
    )


def _candidates(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return every candidate with its offsets and ``scope``.

    Spark returns regex matches and the gaps between them, but not their offsets, so offsets are computed as the
    cumulative sum of the gap and match lengths.
    """
    rules = [*rules, _SCOPE_BREAK]
    running_window = (
        Window.partitionBy("doc_id", "rule")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.expr("gap + matched")).over(running_window).cast("int")
    matches = (
        _find_matches(documents, rules).repartition("doc_id").withColumn("end", end)
    )
    enriched = matches.select(
        "*",
        F.expr("end - size AS start"),
        F.get(_rule_table(rules), F.col("rule")).alias("of"),
    )
    scope = F.count_if(F.col("of.role") == _SCOPE_BREAK.role).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    return (
        enriched.withColumn("scope", scope)
        .filter(
            (F.col("of.role") != _SCOPE_BREAK.role) & F.expr("size >= of.weak_from")
        )
        .selectExpr(
            "doc_id",
            "scope",
            "rule",
            "start",
            "end",
            "end - matched AS match_start",
            "if(size < of.strong_from, 'short_' || of.kind, of.kind) AS kind",
            "coalesce(size >= of.strong_from, false) AS strong",
            "of.role",
            "of.completed_by",
        )
    )


def _find_matches(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the lengths of each match (``matched``), its capture group (``size``) and the preceding ``gap``."""

    def match_lengths(rule_index: int, rule: Rule) -> Column:
        pattern = F.lit(rule.pattern)
        parts = {
            "gap": F.split("text", pattern),
            "matched": F.regexp_extract_all("text", pattern, 0),
            "size": F.regexp_extract_all("text", pattern, 1),
        }
        lengths = F.arrays_zip(
            *(
                F.transform(part, lambda x: F.length(x)).alias(name)
                for name, part in parts.items()
            )
        )
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.when(F.rlike("text", pattern), lengths).alias("found"),
        )

    # Skip texts with no secret or strong candidate, since nothing in them can be reported.
    prefilters = [
        F.col("text").rlike(rule.pattern)
        for rule in rules
        if rule.role == SECRET or rule.strong_from
    ]
    return (
        documents.filter(reduce(or_, prefilters, F.lit(False)))
        .select(
            "doc_id",
            F.inline(
                F.array(
                    *(match_lengths(index, rule) for index, rule in enumerate(rules))
                )
            ),
        )
        .select("doc_id", "rule", F.posexplode("found").alias("place", "match"))
        .select("doc_id", "rule", "place", "match.*")
        .filter("matched IS NOT NULL")
    )


def _rule_table(rules: Sequence[Rule]) -> Column:
    def to_struct(rule: Rule) -> Column:
        return F.struct(
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).alias("role"),
            F.lit(rule.strong_from).cast("int").alias("strong_from"),
            F.lit(rule.weak_from).alias("weak_from"),
            F.lit(list(rule.completed_by)).cast("array<string>").alias("completed_by"),
        )

    return F.array(*map(to_struct, rules))


def _link_candidates(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Return both candidates of every link, using a range join on bins of ``max_gap`` characters.

    Matches of one rule do not overlap, so the number of candidates per bin is bounded regardless of text length.
    """

    def explode_bins(margin: int) -> Column:
        return F.expr(
            f"explode(sequence((start - {margin}) DIV {max_gap}, (end + {margin}) DIV {max_gap})) AS bin"
        )

    span = F.struct("rule", "start", "end", "role", "completed_by")
    secrets = candidates.filter(F.col("role") == SECRET).select(
        "doc_id", "scope", explode_bins(max_gap), span.alias("secret")
    )
    non_secrets = candidates.filter(F.col("role") != SECRET).select(
        "doc_id", "scope", explode_bins(0), span.alias("other")
    )
    links = (
        secrets.join(non_secrets, ["doc_id", "scope", "bin"])
        .withColumn(
            "gap",
            F.expr("greatest(secret.start - other.end, other.start - secret.end, 0)"),
        )
        .filter(f"gap <= {max_gap} AND array_contains(secret.completed_by, other.role)")
    )
    linked_spans = links.selectExpr(
        "doc_id", "gap", "secret.start AS credential", "inline(array(secret, other))"
    )
    return linked_spans.groupBy("doc_id", "rule", "start").agg(
        F.expr("min(struct(gap, credential)).credential AS credential")
    )
