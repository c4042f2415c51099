"""Parsing of loot chat lines (``CHAT_MSG_LOOT``) into item, quantity and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from questline.config import CRAFT_KEYWORDS

# Markers in a loot line: the player's own loot, another looter's loot
# (prefixed with the looter's name) and a crafted item.
OWN_LOOT_MARK = "You receive loot:"
NAMED_LOOT_MARK = " receives loot"
CRAFT_MARK = "You create:"

_ITEM_PAIR = r"\[([^\]]*)\]"
_TIMES_QTY = r"x(\d+)"
_LEADING_QTY = r"(\d+)\s*\["


def loot_item_name(message: Column) -> Column:
    """Text between the first ``[`` and the next ``]``; null without such a pair."""
    return F.when(message.rlike(_ITEM_PAIR), F.regexp_extract(message, _ITEM_PAIR, 1))


def _digits(message: Column, pattern: str) -> Column:
    text = F.regexp_extract(message, pattern, 1)
    return F.when(text != "", text.try_cast("int"))


def loot_quantity(message: Column) -> Column:
    """First ``x<digits>`` anywhere, else digits just before ``[``, else 1."""
    return F.coalesce(_digits(message, _TIMES_QTY), _digits(message, _LEADING_QTY), F.lit(1))


def is_loot_line(message: Column, character: Column) -> Column:
    """The player's own loot: ``You receive loot:`` or ``<character> receives loot``."""
    named = F.concat(character, F.lit(NAMED_LOOT_MARK))
    return F.coalesce(
        message.contains(OWN_LOOT_MARK) | F.coalesce(message.contains(named), F.lit(False)),
        F.lit(False),
    )


def is_craft_line(message: Column) -> Column:
    return F.coalesce(message.contains(CRAFT_MARK), F.lit(False))


def keyword_hits(item_name: Column, keywords: tuple[str, ...] = CRAFT_KEYWORDS) -> Column:
    """How many keywords occur in the item name, each at most once, case-sensitive."""
    hits = F.filter(F.array(*[F.lit(k) for k in keywords]), lambda k: item_name.contains(k))
    return F.coalesce(F.size(hits), F.lit(0)).cast("int")
