"""Derive an organisation's sector from its activity code or from keywords in its mission statement."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_substr, upper

from ballast.functions.expressions import any_of, first_label, map_lookup

# Maps each National Taxonomy of Exempt Entities (NTEE) major group to its reporting sector.
CODE_SECTORS = {
    "A": "Arts, Culture & Humanities",
    "B": "Education",
    "C": "Environment & Animals",
    "D": "Environment & Animals",
    "E": "Healthcare",
    "F": "Mental Health & Crisis",
    "G": "Diseases & Medical Research",
    "H": "Diseases & Medical Research",
    "I": "Crime & Legal",
    "J": "Employment & Jobs",
    "K": "Food, Agriculture & Nutrition",
    "L": "Housing & Shelter",
    "M": "Public Safety & Disaster Relief",
    "N": "Recreation & Sports",
    "O": "Youth Development",
    "P": "Human Services",
    "Q": "International Affairs",
    "R": "Civil Rights & Advocacy",
    "S": "Community Improvement",
    "T": "Philanthropy & Grantmaking",
    "U": "Science & Technology",
    "V": "Social Science Research",
    "W": "Public Policy",
    "X": "Religion",
    "Y": "Mutual Benefit",
    "Z": "Unknown / Unclassified",
}

# Mission keywords by sector, in order of precedence.
MISSION_KEYWORDS = {
    "Education": ("school", "education", "student", "university", "college"),
    "Healthcare": ("health", "hospital", "medical", "clinic", "patient"),
    "Housing & Shelter": ("housing", "shelter", "homeless"),
    "Food, Agriculture & Nutrition": ("food", "hunger", "meal", "nutrition"),
    "Arts, Culture & Humanities": ("art", "museum", "cultural", "theater", "music"),
    "Environment & Animals": ("environment", "conservation", "wildlife", "nature"),
    "Youth Development": ("youth", "child", "kid"),
    "Religion": ("church", "faith", "ministry", "religious", "worship"),
    "Community Improvement": ("community", "civic", "neighborhood"),
    "Science & Technology": ("research", "science", "technology"),
}
DEFAULT_SECTOR = "Human Services"


def major_group(code_col: str) -> Column:
    """Return the first non-whitespace character of an activity code in upper case, even if it is not a letter."""
    return upper(regexp_substr(code_col, lit(r"\P{IsWhite_Space}")))


@cache
def sector_of_group(group: str) -> Column:
    """Look up the sector for a major group column. Returns null for values other than A to Z."""
    return map_lookup(group, CODE_SECTORS)


@cache
def sector_of_mission(lowered_mission: str) -> Column:
    """Return the first sector with a keyword in the lower-cased mission column. Keywords also match inside words."""
    text = col(lowered_mission)
    matches = {
        sector: any_of(map(text.contains, keywords))
        for sector, keywords in MISSION_KEYWORDS.items()
    }
    return first_label(matches, DEFAULT_SECTOR)
