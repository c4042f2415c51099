"""Business parameters of the tracker, with their defaults.

The values below are the tracker's definitions: which spells count as combat
or profession spells, which words mark an alchemy craft, the thresholds the
reports apply and the event kinds the client subscribes to.  They are plain
parameters so that a team can change them without touching the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Event kinds the client subscribes to, followed by the two polled kinds
# (target changes and falling-state frame samples) that the log also carries.
SUBSCRIBED_EVENTS = (
    "PLAYER_LOGIN",
    "PLAYER_MONEY",
    "PLAYER_LEVEL_UP",
    "QUEST_TURNED_IN",
    "CHAT_MSG_LOOT",
    "COMBAT_LOG_EVENT_UNFILTERED",
    "UNIT_SPELLCAST_SUCCEEDED",
    "ZONE_CHANGED_NEW_AREA",
    "PLAYER_LOGOUT",
    "TARGET_CHANGED",
    "FALL_SAMPLE",
)

# Combat spells whose successful casts are counted per session.
COMBAT_SPELLS = (
    "Shadow Bolt",
    "Summon Imp",
    "Summon Voidwalker",
    "Summon Succubus",
    "Summon Felhunter",
    "Create Healthstone",
)

# Profession spells whose casts are counted per session.
PROFESSION_SPELLS = ("Herb Gathering",)

# Words in a crafted item's name that mark it as an alchemy creation.
CRAFT_KEYWORDS = ("Flask", "Elixir", "Potion")

# Target classifications that make a kill an elite kill.
ELITE_CLASSES = ("elite", "rareelite")

# Names of the spell-total columns: the one spell counted on its own and the
# substring that marks a demon summon.
SHADOW_BOLT = "Shadow Bolt"
SUMMON_MARK = "Summon"
HERB_GATHERING = "Herb Gathering"

COPPER_PER_GOLD = 10000
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class TrackerConfig:
    """Parameters shared by the session builder and the reports.

    ``character=None`` means every character; reports then carry a leading
    ``character_name`` column.
    """

    character: str | None = None
    min_session_seconds: int = 480
    min_zone_seconds: int = 180
    gold_valid_after: str = "2025-11-05 00:00:00"
    copper_per_gold: int = COPPER_PER_GOLD
    sample_interval_seconds: float = 0.1
    combat_spells: tuple[str, ...] = COMBAT_SPELLS
    profession_spells: tuple[str, ...] = PROFESSION_SPELLS
    craft_keywords: tuple[str, ...] = CRAFT_KEYWORDS
    elite_classes: tuple[str, ...] = ELITE_CLASSES
    subscribed_events: tuple[str, ...] = field(default=SUBSCRIBED_EVENTS)

    @property
    def sample_interval_micros(self) -> int:
        return int(round(self.sample_interval_seconds * 1_000_000))


DEFAULT = TrackerConfig()
