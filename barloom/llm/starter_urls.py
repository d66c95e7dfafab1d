"""A small set of synthetic labelled URLs to train on until real training data is available.

URLs are generated from the word lists below, using reserved example domains.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession

# Keywords for gambling, adult, drug, advertising, scam and piracy sites.
BLOCKED_WORDS = """
    casino poker slots roulette jackpot bets betting gamble lottery blackjack
    porn xxx adult sex escort nude erotic camgirls
    pills viagra cialis steroids pharma
    ads adserver advert tracker tracking popup affiliate clickbait
    spam scam phishing malware payday
    torrent warez keygen
""".split()
# Keywords for sites that should be allowed.
ALLOWED_WORDS = """
    news journal science history library museum university school research docs wiki manual
    recipes garden travel weather music theatre books poetry health sports finance law city
    council forum software energy climate roads essex alphabet education archive
""".split()
# Words that appear in both blocked and allowed URLs.
NEUTRAL_WORDS = (
    "best top my the world online daily free cheap live hub zone club net 24".split()
)
SECTIONS = "en de fr es page post item view index article 2024".split()
SUBDOMAINS = ("", "", "www.", "m.", "blog.", "shop.")
DOMAINS = ("example", "test", "example.com", "example.net", "example.org")


def starter_urls(spark: SparkSession, count: int = 4000, seed: int = 42) -> DataFrame:
    """Return synthetic ``(url, blocked)`` rows, with one third labelled as blocked."""
    rng = Random(seed)
    labels = [i % 3 == 0 for i in range(count)]
    rows = [(_generate_url(rng, blocked), blocked) for blocked in labels]
    return spark.createDataFrame(rows, "url string, blocked boolean")


def _generate_url(rng: Random, blocked: bool) -> str:
    host_words = [_random_benign_word(rng) for _ in range(rng.randint(1, 2))]
    slug_words = [_random_benign_word(rng) for _ in range(rng.randint(0, 2))]
    if blocked:
        target_words = (
            host_words if rng.random() < 0.75 or not slug_words else slug_words
        )
        target_words[rng.randrange(len(target_words))] = rng.choice(BLOCKED_WORDS)
    host_prefix = rng.choice(SUBDOMAINS) + rng.choice(("-", "-", "")).join(host_words)
    page = ("-".join(slug_words) or str(rng.randrange(10_000))) + rng.choice(
        ("", "/", ".html")
    )
    return f"https://{host_prefix}.{rng.choice(DOMAINS)}/{rng.choice(SECTIONS)}/{page}"


def _random_benign_word(rng: Random) -> str:
    """Return an allowed word, a neutral word or a random pseudoword."""
    pseudoword = "".join(
        rng.choices("aeiou" * 3 + "bcdfghklmnprstvw", k=rng.randint(4, 9))
    )
    return rng.choice(
        (rng.choice(ALLOWED_WORDS), rng.choice(NEUTRAL_WORDS), pseudoword)
    )
