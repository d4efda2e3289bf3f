"""Record linkage that ranks candidate platform accounts for each unknown requester.

Requesters and accounts are described by match features such as 'mailbox:ann.lee' or 'name:ann lee'. Rarer
features carry more weight: a match on one shared by an eighth of all accounts scores 3 bits (Fellegi and
Sunter, "A Theory for Record Linkage", 1969). Only the strongest match in each feature group counts.

Blocking avoids comparing all pairs that share a name. Each combination of an account's features is a blocking
key, and each block keeps only its ``places`` oldest accounts. This pruning does not change the result: a pruned
account is outranked by that many others, which match on at least the same features and win the tie-break.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.functions.measures import most_common
from deskmart.functions.text import mailbox, normalise_person_name
from deskmart.identity.addresses import filter_unknown_requesters
from deskmart.operators.joins import lookup_join
from deskmart.operators.ordering import top_rows
from deskmart.operators.sieve import bloom_filter_by_keys
from deskmart.operators.spelling import find_one_edit_pairs
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.sizes import can_broadcast

# Feature groups, each ordered from strongest to weakest. A partner match alone does not produce a candidate.
ADDRESS_FEATURES = ("near_address", "mailbox")
NAME_FEATURES = ("name", "initial_and_surname")
PARTNER_FEATURES = ("partner",)
FEATURE_GROUPS = (ADDRESS_FEATURES, NAME_FEATURES, PARTNER_FEATURES)
MATCH_FEATURES = tuple(feature for group in FEATURE_GROUPS for feature in group)
# Score bonus, applied unless the account is known to have been created after the requester's first ticket.
TIMING_BITS = 1.0

_ACCOUNT_KEY = ["platform_role", "platform_id"]
_OLDEST_FIRST = ["signed_up_at", *_ACCOUNT_KEY]


def rank_candidates(
    requesters: DataFrame, fact: DataFrame, people: DataFrame, places: int
) -> DataFrame:
    """Return the top ``places`` accounts per unknown email, among those matching on an address or name feature.

    ``score`` is in bits and ``evidence`` lists the contributing features. Ties go to the older account.
    """
    accounts = checkpoint_rows(build_account_features(people))
    unknown_requesters = checkpoint_rows(
        build_requester_features(requesters, fact, accounts)
    )

    requester_blocks = unknown_requesters.select(
        "requester_email", _explode_blocking_keys()
    )
    account_blocks = accounts.select(_explode_blocking_keys(), *_OLDEST_FIRST)
    if can_broadcast(unknown_requesters):
        account_blocks = account_blocks.join(
            F.broadcast(requester_blocks.select("combination")),
            "combination",
            "left_semi",
        )
    else:
        account_blocks = bloom_filter_by_keys(
            account_blocks, requester_blocks.select("combination")
        )
    pruned_blocks = checkpoint_rows(
        top_rows(account_blocks, ["combination"], _OLDEST_FIRST, places)
        .groupBy("combination")
        .agg(F.collect_list(F.struct(*_ACCOUNT_KEY)).alias("shortlist"))
    )
    pairs = checkpoint_rows(
        lookup_join(
            requester_blocks,
            pruned_blocks,
            ["combination"],
            spread_by=["requester_email"],
            how="inner",
        )
        .select("requester_email", F.inline("shortlist"))
        .distinct()
    )
    candidate_accounts = bloom_filter_by_keys(accounts, pairs.select(*_ACCOUNT_KEY))
    enriched_pairs = lookup_join(
        pairs, candidate_accounts, _ACCOUNT_KEY, spread_by=["requester_email"]
    )
    scored = _score_pairs(
        enriched_pairs.join(
            _compute_feature_weights(unknown_requesters, accounts), "requester_email"
        )
    )
    return top_rows(
        scored, ["requester_email"], [F.desc("score"), *_OLDEST_FIRST], places
    ).select(
        "requester_email",
        "requester_name",
        "place",
        *_ACCOUNT_KEY,
        "platform_email",
        "platform_name",
        "score",
        "evidence",
    )


def build_account_features(people: DataFrame) -> DataFrame:
    """Return the accounts from ``build_platform_people`` with one column per match feature."""
    accounts = people.selectExpr(
        "requester_type AS platform_role",
        "coalesce(investor_id, rm_id) AS platform_id",
        "requester_email AS platform_email",
        "coalesce(investor_name, rm_name) AS platform_name",
        "signed_up_at",
        "partner_id",
    )
    return accounts.withColumns(
        _build_match_features("platform_email", "platform_name", is_account=True)
    ).drop("partner_id")


def build_requester_features(
    requesters: DataFrame, fact: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build match features for every unknown email, repeating its row for each platform email one edit away.

    The requester's partner is the most common one resolved from their ticket labels.
    """
    activity = (
        filter_unknown_requesters(fact)
        .groupBy("requester_email", "partner_id")
        .agg(F.count("*").alias("tickets"), F.min("created_at").alias("first_at"))
        .groupBy("requester_email")
        .agg(
            most_common("partner_id", "tickets").alias("partner_id"),
            F.min("first_at").alias("first_ticket_at"),
        )
    )
    names = filter_unknown_requesters(requesters).select(
        "requester_email", "requester_name"
    )
    unknown_requesters = checkpoint_rows(names.join(activity, "requester_email"))
    typo_pairs = find_one_edit_pairs(
        unknown_requesters.select("requester_email"), accounts.select("platform_email")
    )
    features = _build_match_features(
        "requester_email", "requester_name", is_account=False
    )
    return (
        unknown_requesters.join(typo_pairs, "requester_email", "left")
        .withColumns(features)
        .drop("partner_id", "platform_email")
    )


def _build_match_features(
    email_column: str, name_column: str, is_account: bool
) -> dict[str, Column]:
    first_and_last = F.regexp_replace(normalise_person_name(name_column), " .* ", " ")
    # Match on an initial only if exactly one side is abbreviated: 'A. Lee' matches Ann Lee, but Alan Lee does not.
    abbreviated_side = F.when(
        first_and_last.rlike(r"\A. ") == is_account, "account"
    ).otherwise("requester")
    values = {
        "near_address": F.col("platform_email"),
        "mailbox": F.when(F.contains(email_column, F.lit("@")), mailbox(email_column)),
        "name": first_and_last,
        "initial_and_surname": F.when(
            first_and_last.contains(" "),
            F.concat_ws(
                ":",
                abbreviated_side,
                F.regexp_replace(first_and_last, r"\A(.)[^ ]*", "$1"),
            ),
        ),
        "partner": F.col("partner_id"),
    }
    return {
        feature: F.concat(F.lit(f"{feature}:"), F.nullif(values[feature], F.lit("")))
        for feature in MATCH_FEATURES
    }


def _explode_blocking_keys() -> Column:
    """Emit one hashed blocking key per combination of non-null features, using at most one from each group."""
    key_exprs = []
    for combination in product(*([*group, None] for group in FEATURE_GROUPS)):
        features = tuple(filter(None, combination))
        if features not in ((), PARTNER_FEATURES):
            all_non_null = " AND ".join(
                f"{feature} IS NOT NULL" for feature in features
            )
            key_exprs.append(
                f"if({all_non_null}, xxhash64({', '.join(features)}), NULL)"
            )
    return F.expr(
        f"explode(array_compact(array({', '.join(key_exprs)}))) AS combination"
    )


def _compute_feature_weights(requesters: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per unknown email, where ``bits`` maps each feature shared with an account to its weight."""
    exploded_features = F.explode(F.array_compact(F.array(*MATCH_FEATURES))).alias(
        "clue"
    )
    bits = F.log2(F.lit(accounts.count()) / F.count("*"))
    weights = (
        bloom_filter_by_keys(
            accounts.select(exploded_features), requesters.select(exploded_features)
        )
        .groupBy("clue")
        .agg(bits.alias("bits"))
    )
    requester_columns = ["requester_email", "requester_name", "first_ticket_at"]
    matched = lookup_join(
        requesters.select(*requester_columns, exploded_features),
        weights,
        ["clue"],
        ["requester_email"],
        "inner",
    )
    return matched.groupBy(*requester_columns).agg(
        F.map_from_entries(F.collect_set(F.struct("clue", "bits"))).alias("bits")
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``score`` and ``evidence`` to candidate pairs, using account features and the requester's ``bits`` map."""
    weights = {
        feature: F.try_element_at("bits", F.col(feature)) for feature in MATCH_FEATURES
    }
    has_valid_timing = F.expr("(signed_up_at > first_ticket_at) IS NOT TRUE")
    score = sum(
        F.coalesce(*(weights[feature] for feature in group), F.lit(0.0))
        for group in FEATURE_GROUPS
    )
    best_matches = (
        F.coalesce(
            *(F.when(weights[feature].isNotNull(), feature) for feature in group)
        )
        for group in FEATURE_GROUPS
    )
    return pairs.withColumns(
        {
            "score": F.round(
                score + F.when(has_valid_timing, TIMING_BITS).otherwise(0.0), 3
            ),
            "evidence": F.concat_ws(
                ",", *best_matches, F.when(has_valid_timing, "timing")
            ),
        }
    )
