"""URL filtering by host and path rules, and by a weighted vocabulary.

The longest rule that fits a URL decides.  Where none does, an Aho-Corasick
automaton finds vocabulary terms that stand alone in the URL, with no letter on
either side: one strict term rejects it, and so do several distinct soft ones.
Some terms are strict in the host name only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from townsquare.llm.text_keys import spare_name

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Each term is a word with its other forms and spellings, which count once.  These mark a URL by themselves.
STRICT = (
    "anal-sex analsex", "bdsm", "blowjob blowjobs", "boobs boobies", "bukkake", "camgirl camgirls cam-girl cam-girls", "creampie creampies",
    "cumshot cumshots", "deepthroat", "dildo dildos", "gangbang gangbangs", "handjob handjobs", "hentai", "milf milfs", "nsfw",
    "porn porns porno pornos porr pornographic pornography pornstar pornstars", "sexcam sexcams sex-cam sex-cams livesex", "sextoy sextoys sex-toy sex-toys",
    "shemale shemales", "slut sluts slutty", "striptease stripteases", "upskirt upskirts", "whore whores", "x-rated xrated", "xxx",
    "baccarat", "bookmaker bookmakers bookie bookies", "casino casinos kasino kasinos", "freespins free-spins", "sportsbook sportsbooks", "sportwetten",
    "togel", "cialis", "kamagra", "keygen keygens", "levitra", "payday-loan payday-loans", "viagra", "warez",
)
#: These do so in a host name, which says what a site is for; elsewhere they are soft.
HOST = ("adult adults", "erotic erotica erotik erotico erotique", "escort escorts", "gambling gamble gambler gamblers", "nude nudes", "poker",
        "sex sexe sexo sexy sexier sexiest", "slots")
#: These do so together.  Words that only advertise are one term: they need another that says what for.
SOFT = (
    "cheap cheaper cheapest discount discounts free gratis gratuit gratuits hot hottest win wins winner winners winning bonus bonuses",
    "babe babes", "cam cams webcam webcams", "fetish fetishes", "fuck fucks fucked fucker fucking", "girls", "horny", "hookup hookups", "kinky", "lesbian lesbians",
    "naked", "orgasm orgasms", "orgy orgies", "pussy pussies", "tits titties", "topless",
    "apuesta apuestas", "bet bets betting bettor bettors wetten", "bingo", "blackjack", "jackpot jackpots", "lotto lottos lottery lotteries", "roulette", "slot", "wager wagers wagering",
    "crack cracks cracked", "loan loans", "payday", "pharmacy pharmacies", "pill pills", "replica replicas", "spam spams spammer spammers spamming", "torrent torrents", "tramadol", "xanax",
)
SOFT_HITS = 2

#: (verdict, host, path start)
Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty where it is NULL or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(F.coalesce(at, F.lit(0)) > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _UPPER.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (verdict, rule) of the longest rule that fits ``host``, or a domain above it, and the start of ``path``."""
    kind = "struct<verdict:string,rule:string>"
    out = F.lit(None).cast(kind)
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + start).alias("rule")).cast(kind)).otherwise(out)
    return out


def term_counts(url: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Distinct terms that stand alone in ``url``: those that reject it where they are, and others."""
    text, found = url.lower(), {}
    host = re.search(r"://[^/?#]*", text)
    host_end = host.end() if host else 0
    for end, (length, term, strict, in_host) in automaton.iter(text):
        before, after = text[max(0, end - length):end - length + 1], text[end + 1:end + 2]
        if not before.isalpha() and not after.isalpha():
            found[term] = found.get(term, False) or strict or in_host and end < host_end
    strict = sum(found.values())
    return strict, len(found) - strict


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", strict: Sequence[str] = STRICT,
               soft: Sequence[str] = SOFT, soft_hits: int = SOFT_HITS, host_terms: Sequence[str] = HOST) -> DataFrame:
    """``pages`` with host, path, rule, verdict (allow or block), n_strict and n_soft.

    Select the columns to keep first: all pass through the Python workers, and
    those with the names above are replaced.  NULL URLs and URLs without a
    scheme fit no rule; a NULL URL has no terms and is allowed.
    """
    # A form that is in several lists counts by the strictest.
    terms = {form: (len(form), term, kind == 2, kind == 1) for kind, listed in enumerate((soft, host_terms, strict))
             for term in listed for form in term.lower().split()}
    rest = pages.drop("host", "path", "rule", "verdict", "n_strict", "n_soft")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for form, term in terms.items():
            automaton.add_word(form, term)
        automaton.make_automaton()
        for batch in batches:
            urls = batch.column(batch.schema.get_field_index(url_col)).to_pylist()
            counts = [term_counts(u or "", automaton) if terms else (0, 0) for u in urls]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))],
                                             [*batch.schema.names, "n_strict", "n_soft"])

    counted = rest.mapInArrow(count, StructType([*rest.schema.fields, *(StructField(n, LongType()) for n in ("n_strict", "n_soft"))]))
    host, path = host_and_path(F.col(url_col))
    spoiled = (F.col("n_strict") > 0) | (F.col("n_soft") >= soft_hits)
    fitting = spare_name(counted, "fitting_rule")
    return (counted.withColumns({"host": host, "path": path})
            .withColumn(fitting, longest_rule(F.col("host"), F.col("path"), rules))
            .withColumns({"rule": F.col(f"{fitting}.rule"),
                          "verdict": F.coalesce(F.col(f"{fitting}.verdict"), F.when(spoiled, "block").otherwise("allow"))}).drop(fitting))
