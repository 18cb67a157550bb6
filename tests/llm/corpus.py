"""Test data helpers for the corpus tests. All words, languages and toxic terms are synthetic."""

import random

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "north": "ka kor sk ulf rik hel gar sten vik dal bj orn".split(),
    "south": "la mi ó ra ción be ño so li ta ve na".split(),
    "east": "да ми ро ска ни во ля те пу жи ко ва".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row id key content range leads found doc block draw salt label turn tree edit document place".split()


def words(rng: random.Random, num_words: int, lang: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, lang: str = "north") -> str:
    return " ".join(words(random.Random(seed), num_words, lang))


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def brute_force_connected_components(
    ids: list[int], adjacency: list[list[bool]]
) -> list[tuple[int, int, int]]:
    """Return ``(id, degree, minimum id in the component)`` for each node, given an adjacency matrix."""
    neighbours = [
        [j for j, has_edge in enumerate(row) if has_edge and j != i]
        for i, row in enumerate(adjacency)
    ]
    component_ids = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[start]
                stack += neighbours[node]
    return [
        (ids[node], len(neighbours[node]), component_ids[node])
        for node in range(len(ids))
    ]
