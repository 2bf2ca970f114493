"""US billing state normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelcast.columns import UNKNOWN
from funnelcast.functions.text import strip_whitespace

# Postal codes and names of the 50 states and the District of Columbia.
STATE_NAMES = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "DC": "District of Columbia",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}

# Placeholders that users enter for a missing state.
NULL_PLACEHOLDERS = ("", "-", "N/A", "NA", "NULL", "NONE")

OTHER = "OTHER"


def state_code(column: str) -> Column:
    """Normalize a free-text state to its postal code, 'Unknown' if missing, or 'OTHER' if unrecognized."""
    mapping = {
        **{code: code for code in STATE_NAMES},
        **dict.fromkeys(NULL_PLACEHOLDERS, UNKNOWN),
        **{name.upper(): code for code, name in STATE_NAMES.items()},
    }
    lookup = F.map_from_arrays(
        *(
            F.split(F.lit(",".join(strings)), ",")
            for strings in (mapping, mapping.values())
        )
    )
    lookup_key = F.upper(strip_whitespace(f"coalesce({column}, '')"))
    return F.coalesce(F.try_element_at(lookup, lookup_key), F.lit(OTHER))
