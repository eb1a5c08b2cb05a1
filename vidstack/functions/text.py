"""Text expressions: tokenisation and the English stop list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, digits or underscores.
# The possessive quantifier never backtracks, so matching takes constant stack however long a text is.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}+"
# A part of a text: a million characters and the rest of the last word, so that no token is cut.
PART_PATTERN = r"(?s).{1,1000000}\S*+"

# The English stop list the sentiment model was trained with (the 318-word list
# of scikit-learn's text vectorisers), in alphabetical order.
ENGLISH_STOP_WORDS = frozenset("""
a about above across after afterwards again against all almost alone along already also although always am
among amongst amoungst amount an and another any anyhow anyone anything anyway anywhere are around as at
back be became because become becomes becoming been before beforehand behind being below beside besides
between beyond bill both bottom but by call can cannot cant co con could couldnt cry de describe detail do
done down due during each eg eight either eleven else elsewhere empty enough etc even ever every everyone
everything everywhere except few fifteen fifty fill find fire first five for former formerly forty found
four from front full further get give go had has hasnt have he hence her here hereafter hereby herein
hereupon hers herself him himself his how however hundred i ie if in inc indeed interest into is it its
itself keep last latter latterly least less ltd made many may me meanwhile might mill mine more moreover
most mostly move much must my myself name namely neither never nevertheless next nine no nobody none noone
nor not nothing now nowhere of off often on once one only onto or other others otherwise our ours
ourselves out over own part per perhaps please put rather re same see seem seemed seeming seems serious
several she should show side since sincere six sixty so some somehow someone something sometime sometimes
somewhere still such system take ten than that the their them themselves then thence there thereafter
thereby therefore therein thereupon these they thick thin third this those though three through
throughout thru thus to together too top toward towards twelve twenty two un under until up upon us very
via was we well were what whatever when whence whenever where whereafter whereas whereby wherein
whereupon wherever whether which while whither who whoever whole whom whose why will with within without
would yet you your yours yourself yourselves
""".split())


def tokens(col: str | Column) -> Column:
    """All tokens of a text, lower-cased, in order, repeats kept; NULL stays NULL."""
    text = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def distinct_tokens(col: str | Column) -> Column:
    """Each token once, by first appearance; a very long text is read part by part, to hold few repeats at a time."""
    parts = F.regexp_extract_all(F.col(col) if isinstance(col, str) else col, F.lit(PART_PATTERN), F.lit(0))
    return F.aggregate(parts, F.array().cast("array<string>"), lambda found, part: F.array_union(found, tokens(part)))


def content_tokens(col: str | Column, stop_words: frozenset[str] = ENGLISH_STOP_WORDS) -> Column:
    """Tokens without stop words (an ``array_except`` keeps the JVM in charge)."""
    toks = tokens(col)
    stop = F.array(*[F.lit(w) for w in sorted(stop_words)]) if stop_words else None
    if stop is None:
        return toks
    return F.filter(toks, lambda t: ~F.array_contains(stop, t))


def distinct_content_tokens(col: str | Column, stop_words: frozenset[str] = ENGLISH_STOP_WORDS) -> Column:
    """Distinct tokens without stop words (binary term presence)."""
    toks = distinct_tokens(col)
    if not stop_words:
        return toks
    return F.array_except(toks, F.array(*[F.lit(w) for w in sorted(stop_words)]))
