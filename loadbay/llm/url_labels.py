"""Synthetic labelled URLs for bootstrapping the filter until a crawl has its own labels.

URLs are generated from word lists. Both classes share the same host and path formats and the same
benign words. A blocked URL also contains one blocked term, in either its host or its path.
"""

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession

# Terms associated with gambling, drug, adult, advertising and piracy sites.
BLOCKED_TERMS = (
    "bets betting casino jackpot poker roulette slots "
    "cialis pharma pills steroids viagra "
    "escorts nudes porn sex xxx "
    "ads adserver clickbait popunder spam "
    "keygen torrentz warez"
).split()

# Benign words that contain all or most of a blocked term.
HARD_NEGATIVE_TERMS = (
    "alphabets better diabetes sorbets casing jacket pokemon spoken route timeslots "
    "specialist socialism pharmacology pharaoh pillars spills asteroids niagara "
    "resorts denudes popcorn essex sussex sextant "
    "downloads roads threads observer clickable popular spamalot "
    "keyboard torrential warehouse"
).split()

NEUTRAL_TERMS = (
    "about archive best blog books cheap city contact course daily docs events forum free games garden guide health "
    "help history hot journal library live local market museum music news notes online people photos recipes "
    "research review school science shop sport story support theatre top travel university video weather wiki win"
).split()

_SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "shop.", "cdn.")
_DOMAIN_SUFFIXES = (
    "com",
    "org",
    "net",
    "info",
    "io",
    "de",
    "fr",
    "co.uk",
    "example.com",
    "example.org",
    "example.net",
)
_LANGUAGES = ("en", "de", "es", "fr")
_PATH_SUFFIXES = ("", "", "/", ".html", ".php")


def generate_synthetic_urls(count: int, seed: int = 0) -> list[tuple[str, bool]]:
    """Generate ``(url, blocked)`` pairs, a third of them blocked. Half the words are random strings, so hosts rarely repeat."""
    rng = random.Random(seed)

    def generate_word() -> str:
        random_word = "".join(
            rng.choices(string.ascii_lowercase + "aeiou" * 2, k=rng.randint(3, 10))
        )
        return rng.choice(
            [
                random_word,
                random_word,
                rng.choice(NEUTRAL_TERMS),
                rng.choice(HARD_NEGATIVE_TERMS),
            ]
        )

    def generate_url(blocked: bool) -> str:
        host_words = [generate_word() for _ in range(rng.randint(1, 2))]
        path_words = [generate_word() for _ in range(rng.randint(0, 3))]
        if blocked:
            target_words = rng.choice([host_words, path_words or host_words])
            target_words[rng.randrange(len(target_words))] = rng.choice(BLOCKED_TERMS)
        prefix_segments = rng.sample(
            [rng.choice(_LANGUAGES), str(rng.randrange(10_000))], rng.randint(0, 2)
        )
        path = "/".join(
            filter(None, [*prefix_segments, rng.choice("-/_").join(path_words)])
        )
        host = f"{rng.choice(_SUBDOMAINS)}{rng.choice(['-', '-', '.', '']).join(host_words)}.{rng.choice(_DOMAIN_SUFFIXES)}"
        return f"https://{host}/{path}{rng.choice(_PATH_SUFFIXES) if path else ''}"

    return [(generate_url(blocked := i % 3 == 0), blocked) for i in range(count)]


def build_seed_labels(spark: SparkSession, count: int = 9000) -> DataFrame:
    """Build a DataFrame of ``url`` and ``blocked`` for :func:`loadbay.llm.url_filter.fit_url_model`."""
    rows_json = json.dumps(
        [
            {"url": url, "blocked": blocked}
            for url, blocked in generate_synthetic_urls(count)
        ]
    )
    return spark.sql(
        "SELECT inline(from_json(:rows, 'array<struct<url:string,blocked:boolean>>'))",
        {"rows": rows_json},
    )
