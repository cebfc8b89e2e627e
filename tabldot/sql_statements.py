"""SQL statements of results that plain SQL can state, over views named after the tables.

Each statement sits beside the plan it describes; this module only collects them.
"""

from tabldot.plans.calories import CALORIE_LOOKUP_SQL
from tabldot.plans.compose import DAILY_MOTTOS_SQL
from tabldot.plans.poll_history import DUPLICATE_POLLS_SQL, STALE_OPEN_POLLS_SQL, VOTER_PARTICIPATION_SQL
from tabldot.plans.snapshot_reports import (
    AVAILABILITY_RATES_SQL, BASE_PRICE_CHANGES_SQL, COUNT_OPTIONS_SQL, DISH_CATALOG_SQL, MENU_CHECKS_SQL,
    MENU_ID_CHANGES_SQL, MISSING_SNAPSHOT_DAYS_SQL, OPTION_PRICE_CHANGES_SQL, ORDERABLE_OPTIONS_SQL, SNAPSHOT_DAY_STATS_SQL,
    TOP_DISHES_PER_BRANCH_SQL,
)
from tabldot.plans.voting import (
    FLATTEN_REACTIONS_SQL, LATEST_POLLS_SQL, ORPHAN_REACTIONS_SQL, PENDING_POLLS_SQL, RECORD_MESSAGE_IDS_SQL,
    UNCLOSABLE_POLLS_SQL,
)

STATEMENTS = {
    "calorie_lookup": CALORIE_LOOKUP_SQL,
    "orderable_options": ORDERABLE_OPTIONS_SQL,
    "count_options": COUNT_OPTIONS_SQL,
    "dish_catalog": DISH_CATALOG_SQL,
    "menu_checks": MENU_CHECKS_SQL,
    "menu_id_changes": MENU_ID_CHANGES_SQL,
    "availability_rates": AVAILABILITY_RATES_SQL,
    "base_price_changes": BASE_PRICE_CHANGES_SQL,
    "top_dishes_per_branch": TOP_DISHES_PER_BRANCH_SQL,
    "pending_polls": PENDING_POLLS_SQL,
    "flatten_reactions": FLATTEN_REACTIONS_SQL,
    "orphan_reactions": ORPHAN_REACTIONS_SQL,
    "duplicate_polls": DUPLICATE_POLLS_SQL,
    "snapshot_day_stats": SNAPSHOT_DAY_STATS_SQL,
    "missing_snapshot_days": MISSING_SNAPSHOT_DAYS_SQL,
    "daily_mottos": DAILY_MOTTOS_SQL,
    "voter_participation": VOTER_PARTICIPATION_SQL,
    "stale_open_polls": STALE_OPEN_POLLS_SQL,
    "latest_polls": LATEST_POLLS_SQL,
    "unclosable_polls": UNCLOSABLE_POLLS_SQL,
    "record_message_ids": RECORD_MESSAGE_IDS_SQL,
    "option_price_changes": OPTION_PRICE_CHANGES_SQL,
}
