"""Default column names, word lists and markers shared by every job.

The word lists are data, not logic: they are stated once here, in their natural
order, so that flags, explanations and stop-word filters all agree.
"""

from __future__ import annotations

# Canonical column names of the validated review table.
ID_COL = "review_id"
TEXT_COL = "review_text"
LABEL_COL = "label"
HOSPITAL_COL = "hospital_name"
RATING_COL = "rating"
DATE_COL = "review_date"
RAW_SENTIMENT_COL = "sentiment"

# Values that mean "missing" when a whole text field equals one of them exactly
# (no trimming, case as listed). These are the markers spreadsheet and CSV
# tooling commonly writes for an empty cell.
NULL_MARKERS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A",
)

# Label strings (after trimming and lower-casing) that mean a positive review.
POSITIVE_LABELS: tuple[str, ...] = ("positive", "pos", "1")

# Default concern lexicon: category -> keywords, in the order explanations list
# them. Keywords match as lower-case substrings of the lower-cased text.
DEFAULT_LEXICON: dict[str, tuple[str, ...]] = {
    "mistreatment": (
        "rude", "rudely", "ignored", "dismissive", "disrespectful", "insulted",
        "humiliated", "yelled", "arrogant", "negligent", "misbehaved",
        "unprofessional", "attitude", "shouted", "refused",
    ),
    "access_barriers": (
        "wheelchair", "ramp", "accessible", "accessibility", "lift", "elevator",
        "stairs", "disabled", "handicap", "parking", "entrance", "navigation",
        "blind", "mobility",
    ),
    "delays_wait": (
        "waiting", "wait", "waited", "hours", "queue", "queued", "delayed", "delay",
        "slow", "late", "forever", "long time", "appointment", "scheduled",
        "overdue", "hours long",
    ),
    "safety_hygiene": (
        "dirty", "unclean", "unhygienic", "hygiene", "infection", "infested",
        "cockroach", "rats", "smell", "smelly", "stench", "sterile", "contaminated",
        "unsanitary", "blood stained", "broken equipment",
    ),
}

# Stop list for word-frequency reports (57 words).
FREQUENCY_STOPWORDS: tuple[str, ...] = (
    "a", "about", "all", "also", "an", "and", "are", "as", "at", "be", "been",
    "but", "by", "can", "could", "did", "do", "does", "for", "from", "had", "has",
    "have", "here", "i", "in", "into", "is", "it", "its", "just", "more", "my",
    "no", "not", "of", "on", "or", "our", "should", "so", "than", "that", "the",
    "their", "there", "they", "this", "to", "up", "very", "was", "we", "were",
    "will", "with", "would",
)

# Stop list for topic finding: the frequency list plus four words that are too
# common in hospital reviews to separate topics.
TOPIC_STOPWORDS: tuple[str, ...] = FREQUENCY_STOPWORDS + ("even", "good", "great", "hospital")

# Fragments that punctuation removal leaves behind from English contractions
# ("didn't" -> "didn t"); added to the general stop list.
CONTRACTION_FRAGMENTS: tuple[str, ...] = (
    "didn", "doesn", "don", "isn", "wasn", "weren", "aren", "hasn", "haven",
    "hadn", "couldn", "wouldn", "shouldn", "won", "ll", "ve", "re",
)

MISMATCH_A = "A: positive_label+concern_flags"
MISMATCH_B = "B: negative_label+no_flags"
CONSISTENT = "consistent"


def flag_col(category: str) -> str:
    """Name of the 0/1 flag column of a concern category."""
    return f"flag_{category}"


ANY_FLAG = "flag_any_concern"
