"""Synthetic corpora for the tests."""

from __future__ import annotations

import random

from rankmeans.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "a\x00 a",
    "nul\x1cl\u00a0sp\u2003ace",
    "日本語 😀 É é",
    "x" * 700,
]


def make_documents_df(spark, texts):
    """Return a documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka lo mi ren tu é sha por ni wel da os",
) -> str:
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 14 + ["\n", "  "]) for word in words
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, rng.randint(0, 2))
    return " ".join(words)


def generate_corpus_with_duplicates(seed: int, n_texts: int = 160) -> list[str | None]:
    """Return a shuffled mix of exact and near duplicates, shared passages and lines, periodic texts and edge cases."""
    rng = random.Random(seed)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 45)
    line = generate_text(rng, 16)
    generators = [
        lambda: generate_text(rng, rng.randint(1, 90)),
        lambda: original,
        lambda: apply_random_edits(rng, original, rng.randint(1, 5)),
        lambda: f"{generate_text(rng, rng.randint(0, 40))} {passage}\n{generate_text(rng, rng.randint(0, 40))}",
        lambda: f"{generate_text(rng, 25, 'a b')} {line} {generate_text(rng, 25, 'a b')}",
        lambda: (generate_text(rng, rng.randint(1, 4)) + " ") * rng.randint(5, 60),
    ]
    texts = [rng.choice(generators)() for _ in range(n_texts)]
    texts += [
        apply_random_edits(rng, text, 1) for text in texts[:20]
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def generate_labelled_corpus(
    seed: int, n_texts: int = 400
) -> tuple[list[str], list[int]]:
    """Return texts and their quality labels. About 20% of the texts are corrupted in one of three ways."""
    rng = random.Random(seed)
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.upper().replace(" ", "!! "),
    ]
    corruptions.append(
        lambda text: " ".join(f"{word} {rng.randrange(10**6)}" for word in text.split())
    )
    quality = [int(rng.random() > 0.2) for _ in range(n_texts)]
    texts = [generate_text(rng, rng.randint(60, 200)) for _ in quality]
    return [
        text if is_good else rng.choice(corruptions)(text)
        for text, is_good in zip(texts, quality)
    ], quality
