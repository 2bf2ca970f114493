"""Test segment rankings against hand-calculated results."""

from funnelcast.operators.score_reports import (
    get_top_and_bottom_segments,
    aggregate_segment_scores,
)

SCORE_SHEET_SCHEMA = "vertical string, initiative string, win_probability double, predicted_outcome string, model_used string"
NO_INITIATIVE = "(no initiative)"

# Both Health segments average 0.3, up to floating-point error. Energy has only one deal, which is below min_deals.
PROBABILITIES = {
    ("Health", "ALL"): (0.2, 0.4),
    ("Health", "Spring"): (0.3, 0.3),
    ("Retail", None): (0.5, 1.0),
    ("Energy", "Spring"): (0.0,),
}


def collect_list_rows(frame, probabilities, top_n):
    deals = [
        (*segment, score, "Win" if score > 0.5 else "Lose", "suspect")
        for segment, scores in probabilities.items()
        for score in scores
    ]
    rankings_df = get_top_and_bottom_segments(
        aggregate_segment_scores(frame(SCORE_SHEET_SCHEMA, deals), min_deals=2), top_n
    )
    return sorted(
        (*row[:-1], round(row.avg_win_prob, 9)) for row in rankings_df.collect()
    )


def test_near_ties_are_broken_by_name_and_rankings_can_overlap(frame):
    assert collect_list_rows(frame, PROBABILITIES, 2) == [
        ("riskiest", 1, "Health", "ALL", 2, 0.3),
        ("riskiest", 2, "Health", "Spring", 2, 0.3),
        ("strongest", 1, "Retail", NO_INITIATIVE, 2, 0.75),
        ("strongest", 2, "Health", "ALL", 2, 0.3),
    ]


def test_rankings_exclude_segments_below_min_deals(frame):
    assert len(collect_list_rows(frame, PROBABILITIES, 15)) == 6
    assert collect_list_rows(frame, {("Energy", "Spring"): (0.0,)}, 15) == []
