"""Allow or block URLs by the longest matching rule, looked up in a broadcast trie."""

import re
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
MAX_RULE_CHARS = 16 << 20
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(:[0-9]*)?\z"
PATH_SEGMENT_PATTERN = re.compile(r"[^/]*/|[^/]+")
ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
DECISION_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


class Rule(NamedTuple):
    """A `verdict` for `host` and all its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""


class RuleTrie:
    """A trie of rules keyed by host labels in reverse order, then by path segments.

    Each node is a dictionary of its children. A host node stores the root of its path trie under
    `PATHS`. A path node stores the rules that end there or in its next segment under `RULES`.
    """

    PATHS, RULES = 0, 1

    def __init__(self, rules: Iterable[Rule]):
        self._root, n_chars = {}, 0
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK) or not host:
                raise ValueError(
                    f"a rule needs a verdict and a host: {verdict} {host}{path}"
                )
            if (n_chars := n_chars + len(host) + len(path)) > MAX_RULE_CHARS:
                raise ValueError(
                    f"the rules pass {MAX_RULE_CHARS} characters: too many to share"
                )
            host = host.translate(ASCII_LOWERCASE_TABLE)
            node = self._root
            directory, slash, _ = path.rpartition("/")
            for key in [
                *reversed(host.split(".")),
                self.PATHS,
                *PATH_SEGMENT_PATTERN.findall(directory + slash),
            ]:
                node = node.setdefault(key, {})
            node.setdefault(self.RULES, []).append(Rule(verdict, host, path))

    def longest(self, host: str, path: str) -> Rule | None:
        """Return the longest matching rule. Ties prefer block rules, then the longer host."""

        def precedence(rule: Rule) -> tuple:
            return (
                len(rule.host) + len(rule.path),
                rule.verdict == BLOCK,
                len(rule.host),
            )

        matching_rules = (
            rule
            for host_node in _walk_trie(self._root, reversed(host.split(".")))
            if self.PATHS in host_node
            for path_node in _walk_trie(
                host_node[self.PATHS],
                (m[0] for m in PATH_SEGMENT_PATTERN.finditer(path)),
            )
            for rule in path_node.get(self.RULES, ())
            if path.startswith(rule.path)
        )
        return max(matching_rules, key=precedence, default=None)


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = ALLOW,
    bare_hosts: bool = True,
) -> DataFrame:
    """Add the `host`, `path`, longest matching `rule` and `verdict` for each page's `url`.

    The host follows the first `://`, with ASCII letters lowercased. If `bare_hosts`, credentials,
    the port and a trailing dot are stripped so that they cannot be used to bypass a rule. If no
    rule matches, `rule` is null and the verdict is `default`. The same applies to a null URL or
    one without `://`, whose host and path are empty. Each row, including duplicates, is classified
    independently on its full URL, with no shuffle. Existing columns with the four output names
    are overwritten, and empty input produces empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict is {ALLOW} or {BLOCK}, not {default}")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(trie.value.longest, hosts.to_pylist(), paths.to_pylist())
        decisions = [
            (r.host + r.path, r.verdict) if r else (None, default) for r in matches
        ]
        return pa.array(decisions, DECISION_TYPE)

    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    if bare_hosts:
        host = F.regexp_replace(host, HOST_STRIP_PATTERN, "")
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)}
    )
    classified = parsed.withColumn("rule", match_rules("host", "path"))
    return classified.withColumns(
        {"rule": F.col("rule.rule"), "verdict": F.col("rule.verdict")}
    )


def _walk_trie(node: dict, keys: Iterable[str]) -> Iterator[dict]:
    """Yield `node` and its descendants along `keys`, stopping at the first missing key."""
    yield node
    for key in keys:
        if (node := node.get(key)) is None:
            return
        yield node
