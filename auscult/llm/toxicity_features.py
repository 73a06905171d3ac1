"""Dense toxicity features, and the word stems used to learn a toxicity lexicon."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auscult.llm.arrays import covered, distinct
from auscult.llm.words import Words

STEM_LENGTHS = range(4, 10)
# Maps each abusive stem to its evidence (a log-likelihood ratio) and its odds ratio.
Lexicon = Mapping[str, tuple[float, float]]
MIN_EVIDENCE = 8
# Minimum (evidence, odds ratio) for each lexicon tier.
TIERS = ((MIN_EVIDENCE, 0), (16, 0), (40, 0), (120, 0), (16, 10), (16, 30), (16, 80))
CONTEXT_WINDOW_WORDS = 5

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself youre u ur du dich dir dein deine euch tu toi vous votre usted ustedes"
).split()
# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

FEATURES = (
    *(
        f"{kind}_{tier}"
        for tier in range(len(TIERS))
        for kind in ("hits", "variety", "density")
    ),
    "words",
    "second_person_rate",
    "hits_near_second_person",
    "capital_rate",
    "shouted_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
)


def normalize_spellings(vocabulary: pa.Array) -> pa.Array:
    """Lowercase each word, decode leetspeak, strip non-letters and append a trailing space."""
    normalized = pc.ascii_rtrim(pc.utf8_lower(vocabulary), ".,;:!?$@")
    for symbol, letter in LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, symbol, letter)
    return pc.binary_join_element_wise(
        pc.replace_substring_regex(normalized, r"\PL+", ""), "", " "
    )


def iter_stems(normalized: pa.Array) -> Iterator[pa.Array]:
    """Yield the word prefixes of each stem length, with an empty string for shorter words."""
    lengths = pc.utf8_length(normalized)
    for length in STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(normalized, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), prefixes, "")


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    """Return one feature vector per text, in ``FEATURES`` order."""
    words = Words.of(texts)
    vocabulary = words.vocabulary
    codes = words.codes
    doc_ids = words.owners()
    normalized = normalize_spellings(vocabulary)
    doc_lengths = np.maximum(words.counts(), 1)

    def expand_to_words(vocab_values: pa.Array) -> np.ndarray:
        return vocab_values.to_numpy(zero_copy_only=False)[codes]

    def match_rate(pattern: str) -> np.ndarray:
        return (
            words.sums(expand_to_words(pc.match_substring_regex(vocabulary, pattern)))
            / doc_lengths
        )

    tier_masks = _compute_tier_masks(normalized, lexicon)[codes]
    columns = []
    for tier in range(len(TIERS)):
        hit_idx = np.flatnonzero(tier_masks & (1 << tier))
        hits = np.bincount(doc_ids[hit_idx], minlength=len(texts))
        distinct_hits = np.bincount(
            distinct(doc_ids[hit_idx] << 32 | codes[hit_idx]) >> 32,
            minlength=len(texts),
        )
        columns += [hits, distinct_hits, hits / doc_lengths]

    is_pronoun = expand_to_words(
        pc.is_in(normalized, pa.array([f"{word} " for word in SECOND_PERSON_PRONOUNS]))
    )
    pronoun_idx = np.flatnonzero(is_pronoun)
    near_pronoun = covered(
        len(codes),
        np.maximum(
            pronoun_idx - CONTEXT_WINDOW_WORDS, words.bounds[doc_ids[pronoun_idx]]
        ),
        np.minimum(
            pronoun_idx + CONTEXT_WINDOW_WORDS + 1,
            words.bounds[doc_ids[pronoun_idx] + 1],
        ),
    )
    is_obfuscated = expand_to_words(
        pc.match_substring_regex(vocabulary, r"\pL[0-9@$*#_.!]+\pL")
    )
    columns += [
        words.counts(),
        words.sums(is_pronoun) / doc_lengths,
        words.sums(near_pronoun & (tier_masks > 0)),
        match_rate(r"\p{Lu}"),
        match_rate(r"^\PL*\p{Lu}{3,}\PL*$"),
        match_rate(r"[\pP\pS]"),
        match_rate(r"[!?]"),
        words.sums(is_obfuscated) / doc_lengths,
        words.sums(is_obfuscated & (tier_masks > 0)),
    ]
    matrix = np.stack(columns, axis=1, dtype=np.float64)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(FEATURES), matrix.ravel()
    )


def _compute_tier_masks(normalized: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a bitmask per word, with a bit set for each tier that contains one of its stems."""
    scores = np.array([*lexicon.values(), (0, 0)])
    masks = np.packbits(
        (scores[:, None] >= TIERS).all(axis=2), axis=1, bitorder="little"
    )[:, 0]
    lexicon_stems = pa.array(list(lexicon), pa.string())
    indices = [
        pc.index_in(stems, lexicon_stems).fill_null(-1).to_numpy()
        for stems in iter_stems(normalized)
    ]
    return np.bitwise_or.reduce(masks[np.stack(indices)])
