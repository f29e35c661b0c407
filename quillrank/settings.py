"""Ranking job settings and their defaults."""

from __future__ import annotations

from dataclasses import dataclass

DEFAULT_ROUNDS = 100
DEFAULT_DAMPING = 0.85

# The XML elements that describe a publication.
PUBLICATION_ELEMENTS = (
    "article",
    "inproceedings",
    "proceedings",
    "book",
    "incollection",
    "phdthesis",
    "mastersthesis",
)


@dataclass(frozen=True)
class RecordTags:
    """Literal start and end tags that delimit records, paired by position."""

    start: tuple[str, ...]
    end: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.start) != len(self.end):
            raise ValueError(
                f"{len(self.start)} start tags cannot be paired with {len(self.end)} end tags"
            )
        if not self.start or not all(self.start) or not all(self.end):
            raise ValueError(
                "at least one pair of tags is needed, and no tag may be empty"
            )

    @classmethod
    def of_elements(cls, *elements: str) -> RecordTags:
        """Build tags for elements with attributes; the space keeps ``<book `` from matching ``<booktitle>``."""
        return cls(
            tuple(f"<{name} " for name in elements),
            tuple(f"</{name}>" for name in elements),
        )


PUBLICATION_TAGS = RecordTags.of_elements(*PUBLICATION_ELEMENTS)
PERSON_PAGE_TAGS = RecordTags.of_elements("www")


@dataclass(frozen=True)
class ReportNames:
    """Names of the two report subdirectories in the output directory."""

    faculty: str = "ranks_faculty"
    venues: str = "ranks_venues"

    def __post_init__(self) -> None:
        if self.faculty == self.venues or any(
            name in ("", ".", "..") or "/" in name for name in self.both
        ):
            raise ValueError(
                f"report names must be two different plain folder names, not {self.both}"
            )

    @property
    def both(self) -> tuple[str, str]:
        return self.faculty, self.venues


DEFAULT_REPORTS = ReportNames()


@dataclass(frozen=True)
class RankSettings:
    """Input, algorithm and output settings for a ranking run.

    When ``single_file`` is false, each report is written as globally sorted part files,
    which avoids writing all rows through a single task.
    """

    rounds: int = DEFAULT_ROUNDS
    damping: float = DEFAULT_DAMPING
    tags: RecordTags = PUBLICATION_TAGS
    reports: ReportNames = DEFAULT_REPORTS
    single_file: bool = True
    strict_roster: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.damping <= 1:
            raise ValueError(f"damping must lie between 0 and 1, not {self.damping}")


DEFAULT_SETTINGS = RankSettings()
