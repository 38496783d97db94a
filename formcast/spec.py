"""Column lists and constants shared by every job.

The values here fix the data model: the 42 per-game metrics of the match log,
the 12 metrics the win models use, the order of the 48 model inputs, the two
variance-inflation rounds and the confidence-band thresholds.
"""

from __future__ import annotations

# The 42 numeric metrics of a match-log row, in stored column order.
METRICS: tuple[str, ...] = (
    "firstblood", "team_kpm", "ckpm", "firstdragon", "elementaldrakes",
    "opp_elementaldrakes", "elders", "opp_elders", "firstherald", "heralds",
    "firstbaron", "firsttower", "towers", "opp_towers", "firstmidtower",
    "firsttothreetowers", "turretplates", "opp_turretplates", "inhibitors",
    "opp_inhibitors", "dpm", "damagetakenperminute", "wpm", "wcpm", "vspm",
    "earned_gpm", "gspd", "cspm", "golddiffat10", "xpdiffat10", "csdiffat10",
    "killsat10", "assistsat10", "deathsat10", "opp_assistsat10", "golddiffat15",
    "xpdiffat15", "csdiffat15", "killsat15", "assistsat15", "deathsat15",
    "opp_assistsat15",
)

# Descriptor columns read with the metrics, and the label.
DESCRIPTORS: tuple[str, ...] = ("gameid", "teamname", "league", "side", "position", "date")
LABEL = "result"

# The model's block of 11 metrics, in the order the model inputs list them,
# followed by firsttower, which the inputs place after the four blocks.
MODEL_BLOCK: tuple[str, ...] = (
    "inhibitors", "opp_inhibitors", "earned_gpm", "gspd", "xpdiffat10",
    "golddiffat10", "xpdiffat15", "csdiffat10", "firstbaron",
    "firsttothreetowers", "firstmidtower",
)
MODEL_METRICS: tuple[str, ...] = MODEL_BLOCK + ("firsttower",)

# The model metrics that games with partial data have too: all but the state at 10 and 15 minutes.
PARTIAL_METRICS: tuple[str, ...] = tuple(m for m in MODEL_METRICS if not m.endswith(("at10", "at15")))

# The metrics correlated with winning, among which the model metrics were chosen.
CANDIDATE_METRICS: tuple[str, ...] = (
    "csdiffat10", "csdiffat15", "earned_gpm", "firstbaron", "firstmidtower",
    "firsttothreetowers", "firsttower", "golddiffat10", "golddiffat15", "gspd",
    "inhibitors", "opp_inhibitors", "opp_towers", "towers", "xpdiffat10", "xpdiffat15",
)


def model_features() -> list[str]:
    """The 48 model inputs in their fixed order.

    Four blocks of 11 (blue mean, red mean, blue std, red std), then firsttower's
    blue mean, blue std, red mean and red std.
    """
    names = [f"{m}_mean_blue" for m in MODEL_BLOCK]
    names += [f"{m}_mean_red" for m in MODEL_BLOCK]
    names += [f"{m}_std_blue" for m in MODEL_BLOCK]
    names += [f"{m}_std_red" for m in MODEL_BLOCK]
    names += ["firsttower_mean_blue", "firsttower_std_blue",
              "firsttower_mean_red", "firsttower_std_red"]
    return names


FEATURES: tuple[str, ...] = tuple(model_features())


def form_columns(metrics=MODEL_METRICS) -> list[str]:
    """Per-team form columns: every mean, then every deviation."""
    return [f"{m}_mean" for m in metrics] + [f"{m}_std" for m in metrics]


def features_of(metrics) -> list[str]:
    """The model inputs that come from the given metrics, in their fixed order."""
    wanted = {f"{c}_{side}" for c in form_columns(metrics) for side in ("blue", "red")}
    return [f for f in FEATURES if f in wanted]


# Rolling frames, as (first, last) row offsets relative to the current game.
PREGAME_GAMES = 9          # pre-game form covers the nine games before, and needs all of them
CURRENT_FRAME = (-9, 0)    # this game and up to nine before it
WINDOWS_COMPARED = (5, 9, 15)
CURRENT_MIN_ROWS = 9       # current form starts at a team's ninth game

# The two variance-inflation rounds over mean features.
VIF_ROUND_1: tuple[str, ...] = (
    "towers", "opp_towers", "inhibitors", "opp_inhibitors", "earned_gpm", "gspd",
    "xpdiffat10", "golddiffat10", "golddiffat15", "xpdiffat15", "csdiffat15",
    "csdiffat10", "firstbaron", "firsttothreetowers", "firstmidtower",
)
VIF_ROUND_2_DROPS: tuple[str, ...] = ("towers", "opp_towers", "golddiffat15", "csdiffat15")
VIF_ROUND_2: tuple[str, ...] = tuple(m for m in VIF_ROUND_1 if m not in VIF_ROUND_2_DROPS)
VIF_LIMIT = 5.0

# Cumulative confidence bands on the raw probability:
# wins hold p >= t; the 0.5 loss band holds p < 0.5, the others p <= t.
WIN_THRESHOLDS: tuple[float, ...] = (0.9, 0.8, 0.7, 0.6, 0.5)
LOSS_THRESHOLDS: tuple[float, ...] = (0.5, 0.4, 0.3, 0.2, 0.1)

# Cumulative bands on the probability rounded to two places, with the
# confidence each band is reported at.
ROUNDED_WIN_BANDS: tuple[tuple[float, int], ...] = ((0.9, 90), (0.8, 80), (0.7, 70), (0.5, 50))
ROUNDED_LOSS_BANDS: tuple[tuple[float, int], ...] = ((0.1, 90), (0.2, 80), (0.3, 70), (0.49, 50))

# Chart guide lines: a side is favoured at 70% or more and the underdog at 30% or less.
FAVOURED_PCT = 70
UNDERDOG_PCT = 30

# Text format of the log's game start time.
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Split and seed defaults.
SPLIT_SEED = 42
TRAIN_PERCENT = 80
FOREST_TREES = 500
FOREST_SEED = 42
FOREST_SIZES: tuple[int, ...] = (10, 50, 100, 200, 500)
EARLY_STOP_PATIENCE = 5
MAX_STEPS = 100
PROBABILITY_CLIP = 1e-7

MODEL_NAMES = ("sequential", "random_forest")
