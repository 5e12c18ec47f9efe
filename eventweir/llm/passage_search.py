"""Match thresholds and search settings for duplicate passage detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PassageSearch:
    """Settings for finding passages of at least `min_words` words with a word edit rate up to `1 - min_similarity`.

    A passage starts and ends with `seed_words` exactly matching words. Any `seed_words + window - 1` consecutive
    matching words contain a seed for the quick search. Two documents are compared if their shared seeds span
    `min_chain_words`, and chains are penalized by `gap_cost` per word between seeds. Word matching is
    case-insensitive for ASCII letters only.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    window: int = 8
    gap_cost: float = 0.1
    min_chain_words: int = 15

    def __post_init__(self) -> None:
        if self.seed_words + self.window - 1 > self.min_words:
            raise ValueError(
                "a passage of min_words must be long enough to hold a whole window of seeds"
            )

    @property
    def link_words(self) -> range:
        """Allowed distances, in words, between the starts of linked seeds.

        Ranges from the distance between the first and last seeds of a minimum-length passage up to twice that.
        """
        min_distance = max(self.min_words - self.seed_words, 1)
        return range(min_distance, 2 * min_distance)

    @property
    def reseed_margin(self) -> int:
        """Number of words the full search scans on each side of a chain, enough to reach any linked seed."""
        return 2 * self.min_words

    @property
    def max_step(self) -> int:
        """Maximum distance, in words, between the starts of consecutive seeds in a run."""
        return 2 * self.window
