"""Allow or block URLs using glob rules, all evaluated in a single pass over each URL.

Rules match against a URL's canonical form: a leading dot, the ASCII-lowercased host, and the path. Scheme, query and
fragment are dropped. The leading dot lets ``*.example.org/**`` match both that host and all its subdomains.

Rule lists can be of any length. A host-specific glob like this can only match URLs under that host, so each batch of
URLs runs through size-limited automata containing only the globs for its hosts, plus the host-independent globs.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.llm import arrays
from weekwatch.llm.batches import limit_arrow_batch_size
from weekwatch.llm.frames import nest_columns, unnest_columns
from weekwatch.llm.globs import GlobAutomaton, escape

ALLOW, BLOCK = "allow", "block"
AUTOMATON_SYMBOLS = 1 << 13

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NAMED_HOST = re.compile(r"\*\.([^*?/\\]*)(?:/|\Z)")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs whose canonical form matches any of ``globs``."""

    verdict: str
    name: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @classmethod
    def glob(cls, verdict: str, pattern: str) -> Self:
        return cls(verdict, pattern, (pattern,))

    @classmethod
    def site(cls, verdict: str, prefix: str) -> Self:
        """For a prefix like ``example.org/es/``: that host and its subdomains, and every path that starts so."""
        host, slash, path = prefix.partition("/")
        host_glob = f"*.{escape(host.encode().lower().decode())}"
        return cls(
            verdict,
            prefix,
            (
                (f"{host_glob}/{escape(path)}**",)
                if slash
                else (host_glob, f"{host_glob}/**")
            ),
        )


class _HostGlobIndex:
    """Globs in order of precedence, indexed by host."""

    def __init__(self, globs: Sequence[str]):
        self._globs = globs
        self._by_host = defaultdict(list)
        for glob_id, glob in enumerate(globs):
            host_match = _NAMED_HOST.match(glob)
            self._by_host[host_match and host_match[1]].append(glob_id)
        generic_ids = np.array(self._by_host.pop(None, []), int)
        self._general = [
            (generic_ids[chunk], automaton)
            for chunk, automaton in self._automata(generic_ids)
        ]
        self._most_labels = max(
            (host.count(".") + 1 for host in self._by_host), default=0
        )

    def _automata(self, glob_ids: np.ndarray) -> Iterable[tuple[slice, GlobAutomaton]]:
        globs = [self._globs[glob_id] for glob_id in glob_ids]
        chunks = arrays.slices(
            np.array([len(glob) + 1 for glob in globs], int), AUTOMATON_SYMBOLS
        )
        return ((chunk, GlobAutomaton.compile(globs[chunk])) for chunk in chunks)

    def first_matches(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return the index of the first matching glob for each URL, or null if none matches."""
        rows_by_host = defaultdict(list)
        for row, host in enumerate(hosts.to_pylist()):
            labels = host.rsplit(".", self._most_labels)
            for suffix in self._by_host.keys() & {
                ".".join(labels[start:]) for start in range(len(labels))
            }:
                rows_by_host[suffix].append(row)
        urls = pc.binary_join_element_wise(".", hosts, paths, "")
        best_ids = np.full(len(hosts), len(self._globs))

        def update_matches(
            glob_ids: np.ndarray, automaton: GlobAutomaton, rows: np.ndarray
        ) -> None:
            matched_ids = np.append(glob_ids, len(self._globs))[
                automaton.first_matches(urls.take(rows))
            ]
            best_ids[rows] = np.minimum(best_ids[rows], matched_ids)

        for generic_matcher in self._general:
            update_matches(*generic_matcher, np.arange(len(urls)))
        host_globs = sorted(
            (glob_id, host) for host in rows_by_host for glob_id in self._by_host[host]
        )
        glob_ids = np.array([glob_id for glob_id, _ in host_globs], int)
        for chunk, automaton in self._automata(glob_ids):
            rows = np.concatenate(
                [rows_by_host[host] for host in {host for _, host in host_globs[chunk]}]
            )
            update_matches(glob_ids[chunk], automaton, np.unique(rows))
        return pa.array(best_ids, mask=best_ids == len(self._globs))


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, replacing existing columns with those names.

    The matching rule with the longest name takes precedence, and block rules win ties. If no rule matches, ``rule``
    is null and the verdict is ``default``. A URL that is null or has no ``://`` gets an empty host and path. Each row
    is evaluated independently on its full URL, without a shuffle. Empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(pages.sparkSession)
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    glob_index = _HostGlobIndex([glob for rule in sorted_rules for glob in rule.globs])
    names = pa.array(
        [rule.name for rule in sorted_rules for _ in rule.globs], pa.string()
    )
    verdicts = pa.array(
        [rule.verdict for rule in sorted_rules for _ in rule.globs], pa.string()
    )

    @F.arrow_udf("rule string, verdict string")
    def evaluate_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matched_ids = glob_index.first_matches(
            hosts.cast(pa.string()), paths.cast(pa.string())
        )
        columns = [
            names.take(matched_ids),
            verdicts.take(matched_ids).fill_null(default),
        ]
        return pa.StructArray.from_arrays(columns, ["rule", "verdict"])

    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = nest_columns(
        pages,
        host=F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path=path,
    )
    evaluated = parsed.withColumn("decision", evaluate_rules("host", "path"))
    return unnest_columns(
        evaluated.select("*", "decision.*"), "host", "path", "rule", "verdict"
    )
