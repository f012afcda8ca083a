"""URL filtering with many pattern rules, of which each URL runs only the few that could match.

A rule is a regular expression and the words that any URL it matches must contain. Each rule is filed under the
one of its words that is rarest in the URLs at hand. A URL is cut into words, these fetch the rules filed under them,
and only those expressions run. The longest rule that matches decides.

Patterns are written as in public block lists and read from a table, see ``read_rules``:

- ``^`` one character that is no letter or digit, or either end of the URL
- ``*`` any text, also none
- ``||`` in front: where the host or one of its parts begins
- ``|`` at the end: the end of the URL
- ``{a,b}`` either of these, as a rule each
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[a-z0-9]+")
#: A word in a pattern that stands whole in every URL which the pattern matches: with a border on either side.
_WHOLE = re.compile(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])")
_SIGNS = {"^": r"(?:[^a-z0-9]|\A|\Z)", "*": ".*?"}
_compiled = lru_cache(maxsize=None)(re.compile)


@dataclass(frozen=True)
class Rule:
    """``words``: lower-case runs of letters and digits that stand whole in every URL that ``pattern`` matches."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    #: Rules on hosts go before other patterns, whatever their length.
    rank: int = 0


def host_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and the start of the path, such as ``("example.com", "/en/", "block")``."""
    whole = host + (path if path.endswith("/") else path.rpartition("/")[0])
    return Rule(host + path, verdict, rf"(?s)\A(?:[^/]*\.)?{re.escape(host + path)}", tuple(WORDS.findall(whole.lower())), 1)


def pattern_rules(pattern: str, verdict: str = "block") -> list[Rule]:
    """The rules that a pattern stands for, on host and path in any case. Each needs a word with a border on either side."""
    choices = [part.split(",") if i % 2 else [part] for i, part in enumerate(re.split(r"\{([^{}]*)\}", pattern.lower()))]
    rules = []
    for name in map("".join, product(*choices)):
        body = name.removeprefix("||")
        inner = body.removesuffix("|")
        expression = "".join(_SIGNS.get(c) or re.escape(c) for c in inner)
        front, back = r"\A(?:[^/]*\.)?" if body != name else "", r"\Z" if inner != body else ""
        rules.append(Rule(name, verdict, f"(?ais){front}{expression}{back}", tuple(_WHOLE.findall(name))))
    return rules


def read_rules(table: DataFrame, most: int = 1_000_000) -> list[Rule]:
    """The rules of a table with the columns ``pattern`` and ``verdict`` (allow or block).

    Every task holds all rules, so a table of more than ``most`` rows is an error. Rows without a pattern are left out.
    """
    rows = table.select("pattern", "verdict").where("pattern is not null").distinct().limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"more than {most} rules")
    if wrong := sorted({str(r.verdict) for r in rows} - {"allow", "block"}):
        raise ValueError(f"verdicts other than allow and block: {wrong}")
    return [rule for r in rows for rule in pattern_rules(r.pattern, r.verdict)]


#: Rules for the hosts of the crawl.
HOST_RULES = [
    host_rule("com", "/", "allow"),
    host_rule("example.com", "/en/", "block"),
    host_rule("www.example.com", "/en/", "allow"),
    host_rule("net", "/es/", "block"),
    host_rule("net", "/fr/", "block"),
]
#: Addresses of pages without prose worth keeping, by kind, and exceptions from them.
BLOCKED = [
    # gambling
    "^{betting,casino,casinos,gambling,jackpot,lottery,poker,slots,sportsbook}^",
    "^{bonus,free,live,online,sports}^{bet,bets,bingo,roulette,spins}^",
    # medicines sold without a doctor
    "^viagra^", "^{buy,cheap,discount,generic,order}^{drugs,meds,pills,tablets}^",
    # adult
    "^{escort,escorts,porn,xxx}^", "||adult^",
    # advertising and tracking
    "^{adserver,doubleclick}^", "^{ad,ads}^{banner,click,clicks,server,track,tracker,tracking}^",
    # link farms
    "^{backlink,link,links,seo,spam}^{farm,network,wheel}^",
    # pirated copies
    "^{torrent,torrents,warez}^", "^{crack,keygen,serial}^download^",
    # shops' and members' forms
    "^{basket,captcha,cart,checkout,login,register,signin,signup}^", "/wp-{admin,login}*.php|", "^{forgot,reset}^password^",
    # endless lists
    "/calendar/{day,month,week}/", "/{category,search,tag}/*/page/",
    # files that are no pages
    ".{css,gif,jpg,js,mp4,png,svg,zip}|",
]
ALLOWED = ["||adult^{education,learning,literacy}^", "/wiki/*^{casino,gambling,lottery,poker}^"]
PATTERN_RULES = [r for verdict, patterns in (("block", BLOCKED), ("allow", ALLOWED)) for p in patterns for r in pattern_rules(p, verdict)]


def rule_index(urls: DataFrame, rules: list[Rule], url: str = "url") -> dict[str, list[Rule]]:
    """The rules by their rarest word. Only words that rules have are counted, so the counts are as few as these."""
    if bare := [r.name for r in rules if not r.words]:
        raise ValueError(f"rules without a word to file them under: {bare[:5]}")
    words = sorted({w for r in rules for w in r.words})
    wanted = urls.sparkSession.createDataFrame([(w,) for w in words], "word string")
    found = urls.select(F.explode(F.array_distinct(F.split(F.lower(F.col(url)), "[^a-z0-9]+"))).alias("word"))
    counts = dict(found.join(F.broadcast(wanted), "word", "left_semi").groupBy("word").count().collect())
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.words, key=lambda w: (counts.get(w, 0), w))].append(rule)
    return dict(index)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A to Z in lower case) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def judge(host: str, path: str, index: dict[str, list[Rule]]) -> Rule | None:
    """The deciding rule: of those that match, a host rule before others, then the longest, then the first by name."""
    text = host + path
    words = set(WORDS.findall(text.encode().lower().decode()))
    found = {r for w in words for r in index.get(w, ()) if _compiled(r.pattern).search(text)}
    return min(found, key=lambda r: (-r.rank, -len(r.name), r.name), default=None)


def filter_urls(pages: DataFrame, rules: list[Rule] | None = None, id_col: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, deciding host rule, verdict and matched pattern of every row's URL.

    ``rule`` is the host rule or null; without one the other patterns decide, and a URL that none matches is allowed, also
    a null or empty one. Repeated rows stay; other columns are not read.
    """
    index = rule_index(pages, HOST_RULES + PATTERN_RULES if rules is None else rules, url)
    slim = pages.select(F.col(id_col), F.col(url).cast("string").alias("_url"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(u) for u in batch.column(1).to_pylist()]
            hits = [judge(host, path, index) for host, path in parts]
            yield pa.record_batch({
                id_col: batch.column(0),
                "host": pa.array([h for h, _ in parts], pa.string()), "path": pa.array([p for _, p in parts], pa.string()),
                "rule": pa.array([r.name if r and r.rank else None for r in hits], pa.string()),
                "verdict": pa.array([r.verdict if r else "allow" for r in hits], pa.string()),
                "pattern": pa.array([r.name if r and not r.rank else None for r in hits], pa.string()),
            })

    kind = slim.schema[0].dataType.simpleString()
    return slim.mapInArrow(run, f"`{id_col}` {kind}, host string, path string, rule string, verdict string, pattern string")
