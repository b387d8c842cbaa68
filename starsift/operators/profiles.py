"""Configuration profiles for the Naive Bayes classifier."""

from __future__ import annotations

from dataclasses import dataclass

from starsift.functions.text import STOP_LISTS

RATINGS = (0, 1, 2, 3, 4)
NEGATIVE, POSITIVE = RATINGS[0], RATINGS[-1]

# Scores within this tolerance are tied, so floating-point summation order cannot decide the class.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Profile:
    """Tokenization, training and scoring options. Override them with ``dataclasses.replace``.

    Attributes:
        name: The profile name shown in reports.
        stopwords: Tokens that are ignored.
        repeats_in_scoring: Score every occurrence of a word instead of each distinct word once.
        keep_wordless: Include reviews without words in the priors and predict them from the priors.
        ties_to_highest: Break ties in favour of the highest class instead of the lowest.
        classes: The class labels, in ascending order.
        unseen_probability: The likelihood assigned to a word unseen in a class.
        repeats_in_training: Count every occurrence of a word instead of once per review.
        word_pairs: Add bigrams as extra terms.
        buckets: The number of feature hashing buckets, which bounds the model size.
        require_every_class: Only predict if every class has at least one training review.
    """

    name: str
    stopwords: tuple[str, ...]
    repeats_in_scoring: bool
    keep_wordless: bool
    ties_to_highest: bool
    classes: tuple[int, ...] = (NEGATIVE, POSITIVE)
    unseen_probability: float = 1e-10
    repeats_in_training: bool = True
    word_pairs: bool = False
    buckets: int | None = None
    require_every_class: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "stopwords", tuple(sorted(set(self.stopwords))))
        object.__setattr__(self, "classes", tuple(sorted(set(self.classes))))
        if len(self.classes) < 2 or self.classes[0] < 0:
            raise ValueError(
                "a classifier needs at least two classes, none of them negative"
            )
        if not 0 < self.unseen_probability <= 1:
            raise ValueError("unseen_probability must be above 0 and at most 1")
        if self.buckets is not None and self.buckets < 1:
            raise ValueError("buckets must be at least 1")


PRESENCE = Profile(
    name="presence",
    stopwords=STOP_LISTS["presence"],
    repeats_in_scoring=False,
    keep_wordless=False,
    ties_to_highest=True,
)

FREQUENCY = Profile(
    name="frequency",
    stopwords=STOP_LISTS["frequency"],
    repeats_in_scoring=True,
    keep_wordless=True,
    ties_to_highest=False,
)

PROFILES = {profile.name: profile for profile in (PRESENCE, FREQUENCY)}
