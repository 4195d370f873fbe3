"""Synthetic text generators and reference implementations for testing the corpus operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

# Edge cases for whitespace, Unicode scripts, control characters and contractions.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "  two  spaces \n\n and a tail  ",
    "it's they'LL 's ''s don't",
    "no\xa0 break\u2003 \u3000wide\x85 next\u2028 line \x1c\x1d x",
    "漢字かな 한국어 русский हिन्दी 🙂🙂 e\u0301 ß É İ 𐐀",
    "nul\x00byte <|endoftext|> <unk> ▁ 12345 3.14 a1b2",
    "x" * 3000,
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def random_text(seed: object, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate ``num_words`` random words. Texts with different seeds share no word sequences."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new words."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(text: str | None, n: int) -> list[tuple[str, ...]]:
    words = words_of(text)
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def shingles_of(text: str | None) -> Counter:
    return Counter(word_ngrams(text, 5) or [tuple(words_of(text))])


def jaccard(left: Counter, right: Counter) -> float:
    intersection_size = sum(
        min(left[key], right[key]) for key in left.keys() & right.keys()
    )
    return intersection_size / (left.total() + right.total() - intersection_size)


def cluster_by_brute_force(texts: list[str | None]) -> list[int]:
    """Return the lowest index in each text's connected component, linking pairs with Jaccard similarity >= 0.8."""
    shingles, cluster_ids = list(map(shingles_of, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and jaccard(shingles[i], shingles[j]) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def get_executed_plan(df: DataFrame, capsys) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]
