"""Behavioural detection rules on unscaled features, mapped to MITRE ATT&CK techniques."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import USER_WEEK_KEYS, Vocabulary
from weekwatch.functions.literals import sql_text
from weekwatch.functions.times import entity_key
from weekwatch.operators.joins import skew_safe_join
from weekwatch.operators.profiles import combine_profiles, stacked_profiles
from weekwatch.operators.tallies import compute_event_metrics
from weekwatch.session import union_all
from weekwatch.sources.events import to_log_events
from weekwatch.storage.workspace import materialize

NO_LABEL = "—"


@dataclass(frozen=True)
class Rule:
    """An indicator's trigger condition, ATT&CK labels and filter for supporting log events.

    ``condition`` is a SQL predicate on weekly features. ``evidence`` is a SQL predicate on per-event metrics.
    """

    name: str
    condition: str
    tactic: str
    technique: str
    tech_id: str
    log_name: str
    evidence: str

    @property
    def tag(self) -> str:
        return f"{self.tactic} | {self.technique} ({self.tech_id})"


# Built-in threshold rules, with the ATT&CK tactic, technique and technique ID that each suggests.
RULES = (
    Rule(
        name="offhours_access",
        condition="offhour_logons >= 3",
        tactic="Credential Access",
        technique="Valid Accounts",
        tech_id="T1078",
        log_name="logon",
        evidence="offhour_logons = 1",
    ),
    Rule(
        name="multi_host_access",
        condition="unique_pcs >= 4",
        tactic="Lateral Movement",
        technique="Remote Services / Lateral Movement",
        tech_id="T1021",
        log_name="logon",
        evidence="pcs IS NOT NULL OR unnamed_pcs = 1",
    ),
    Rule(
        name="write_burst",
        condition="file_writes >= 40 OR file_ops >= 100",
        tactic="Collection",
        technique="Data from Local System",
        tech_id="T1005",
        log_name="file",
        evidence="file_ops = 1",
    ),
    Rule(
        name="large_bytes",
        condition="bytes_total >= 500000000",
        tactic="Exfiltration",
        technique="Exfiltration Over Network",
        tech_id="T1041",
        log_name="file",
        evidence="bytes_total IS NOT NULL",
    ),
    Rule(
        name="usb_activity",
        condition="usb_mounts >= 1",
        tactic="Exfiltration",
        technique="Exfiltration via Removable Media",
        tech_id="T1052",
        log_name="device",
        evidence="usb_mounts = 1",
    ),
    Rule(
        name="auth_fail_spike",
        condition="auth_events - auth_success >= 6",
        tactic="Credential Access",
        technique="Brute Force",
        tech_id="T1110",
        log_name="auth",
        evidence="auth_success = 0",
    ),
    Rule(
        name="low_success_rate",
        condition="success_rate < 0.75",
        tactic="Credential Access",
        technique="Password Spraying/Guessing",
        tech_id="T1110",
        log_name="auth",
        evidence="auth_success = 0",
    ),
    Rule(
        name="night_auth_spike",
        condition="night_auth >= 5",
        tactic="Defense Evasion",
        technique="Use of Unusual Hours",
        tech_id="T1036",
        log_name="auth",
        evidence="night_auth = 1",
    ),
    Rule(
        name="host_sprawl",
        condition="uniq_src >= 5 OR uniq_dst >= 7",
        tactic="Lateral Movement",
        technique="Internal Pivoting / Discovery",
        tech_id="T1046",
        log_name="auth",
        evidence="true",
    ),
    Rule(
        name="neg_keyword_spike",
        condition="kw_hits >= 5",
        tactic="Collection",
        technique="Sensitive Data Signals in Email",
        tech_id=NO_LABEL,
        log_name="mail",
        evidence="kw_hits = 1",
    ),
    Rule(
        name="email_surge",
        condition="emails >= 80",
        tactic="Collection",
        technique="Bulk Emailing (Staging)",
        tech_id=NO_LABEL,
        log_name="mail",
        evidence="emails = 1",
    ),
)


def rules_for_log(log_name: str, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """Return the rules whose evidence comes from the given log."""
    return [rule for rule in rules if rule.log_name == log_name]


def with_indicators(features: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add one boolean column per rule. A rule whose features are null does not fire."""
    return features.selectExpr(
        "*", *(f"({rule.condition}) IS TRUE AS {rule.name}" for rule in rules)
    )


def indicators_by(attribute: str, rules: Sequence[Rule]) -> dict[str, str]:
    """Map each distinct ``attribute`` value, in sorted order, to SQL that is true if any of its rules fired."""
    values = sorted({getattr(rule, attribute) for rule in rules})
    return {
        value: " OR ".join(
            rule.name for rule in rules if getattr(rule, attribute) == value
        )
        for value in values
    }


def fired_labels(attribute: str, rules: Sequence[Rule]) -> Column:
    """Return the sorted, distinct ``attribute`` values (names, tactics or tags) of the rules that fired."""
    label_exprs = (
        f"IF({condition}, {sql_text(value)}, '')"
        for value, condition in indicators_by(attribute, rules).items()
    )
    return F.expr(f"array_remove(array({', '.join(label_exprs)}), '')")


def with_tags(indicators: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``tags``: the techniques of the indicators that fired, or an empty array."""
    return indicators.withColumn("tags", fired_labels("tag", rules))


def scored_evidence(vectors: DataFrame) -> DataFrame:
    """Return each scored key's unscaled features, using only sources that have it in their test split."""
    return combine_profiles(vectors.filter("split = 'test'"), by=["entity_key"])


def explain(
    decisions: DataFrame, evidence: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add indicators and tags derived from ``evidence`` to every decision, flagged or not."""
    tagged = with_tags(
        with_indicators(decisions.join(evidence, "entity_key", "left"), rules), rules
    )
    return tagged.select(*decisions.columns, *(rule.name for rule in rules), "tags")


def evidence_events(
    logs: Mapping[str, DataFrame],
    rules: Sequence[Rule] = RULES,
    words: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Return the log events that support fired indicators, one row per event and indicator.

    Both sides of the join encode their rules as a bitmask, so each event is joined only once.
    """

    def bitmask_sql(conditions: Mapping[int, str]) -> str:
        return " | ".join(
            [
                "0L",
                *(
                    f"IF({condition}, {1 << i}L, 0L)"
                    for i, condition in conditions.items()
                ),
            ]
        )

    fired_rules = stacked_profiles(logs, words).selectExpr(
        *USER_WEEK_KEYS,
        f"{bitmask_sql({i: rule.condition for i, rule in enumerate(rules)})} AS fired",
    )
    fired_rules = materialize(fired_rules.filter("fired != 0"), "fired-rules")
    events = union_all(
        compute_event_metrics(
            to_log_events(log_df, name, ["event_id"]),
            [name],
            words,
            ["log_name", "event_id", "event_time"],
        )
        .withColumn(
            "backs",
            F.expr(
                bitmask_sql(
                    {
                        i: rule.evidence
                        for i, rule in enumerate(rules)
                        if rule.log_name == name
                    }
                )
            ),
        )
        .select(*USER_WEEK_KEYS, "log_name", "event_id", "event_time", "backs")
        for name, log_df in logs.items()
    )
    rule_names_sql = ", ".join(
        f"IF(backs & fired & {1 << i}L != 0, '{rule.name}', NULL)"
        for i, rule in enumerate(rules)
    )
    return (
        skew_safe_join(events, fired_rules, USER_WEEK_KEYS)
        .filter("backs & fired != 0")
        .withColumn("indicator", F.expr(f"explode(array({rule_names_sql}))"))
        .filter("indicator IS NOT NULL")
        .select(
            entity_key().alias("entity_key"),
            "indicator",
            "log_name",
            "event_id",
            "event_time",
        )
    )
