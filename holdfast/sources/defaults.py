"""Default settings, used when a table is missing from the settings folder."""

# Payment tiers by country code: 2 for the most developed card markets, 1 for mid-tier markets.
_TIER_2_COUNTRIES = "AT AU BE CA CH DE DK FI FR GB HK IE IS JP KR LU NL NO NZ SE SG US"
_TIER_1_COUNTRIES = "AE AR BR CL CN CO CZ GR HU ID IL IN MX MY PH PL PT RO SA TH TR ZA"
COUNTRY_TIERS = {
    **dict.fromkeys(_TIER_2_COUNTRIES.split(), 2),
    **dict.fromkeys(_TIER_1_COUNTRIES.split(), 1),
}

# The tier of each subscription plan, from 1 to 4.
PLAN_TIERS = {"basic": 1, "pro": 2, "creator": 3, "teams": 3, "ultimate": 4}

# Value format and template for each feature that can be reported as a churn reason. Any value of a
# feature can raise the score, so each template must be accurate for all values.
REASON_TEMPLATES = {
    "payment_fail_rate": ("pct", "Declined payments: {value}"),
    "fail_count": ("int", "Number of declined payments: {value}"),
    "card_country_mismatch": (
        "fixed",
        "Match between card country and billing country",
    ),
    "has_prepaid": ("fixed", "Use of a prepaid card"),
    "has_debit": ("fixed", "Use of a debit card"),
    "high_risk_country": ("fixed", "How often payments fail in the billing country"),
    "bank_country_tier": ("fixed", "Payment tier of the bank's country"),
    "cvc_missing_rate": ("pct", "Payments without a security code: {value}"),
    "has_secure_fail": ("fixed", "Outcome of 3-D Secure checks"),
    "is_business": ("fixed", "Use of a company card"),
    "uses_wallet": ("fixed", "Use of a digital wallet"),
    "total_purchases": ("fixed", "Number of purchases"),
    "sub_updates": ("fixed", "Number of plan changes"),
    "plan_tier": ("int", "Plan tier: {value}"),
    "completion_rate": ("pct", "Completed requests: {value}"),
    "nsfw_rate": ("pct", "Requests held back by the content filter: {value}"),
    "avg_credit_cost": ("dp0", "Credits per request: {value}"),
    "unique_models": ("int", "Models used: {value}"),
    "gen_trend": ("fixed", "Course of activity"),
    "frustration_score": ("dp2", "Weighted share of requests that went wrong: {value}"),
    "avg_resolution": ("dp1", "Mean resolution grade: {value}"),
    "avg_duration": ("dp0", "Mean output length in seconds: {value}"),
    "days_to_first_gen": ("int", "Days from sign-up to first request: {value}"),
    "quiz_high_cost": ("fixed", "Quiz answer on cost"),
    "quiz_hard_prompt": ("fixed", "Quiz answer on prompting"),
    "quiz_inconsistent": ("fixed", "Quiz answer on consistency"),
    "quiz_limited": ("fixed", "Quiz answer on quotas"),
    "is_beginner": ("fixed", "Quiz answer on experience"),
    "usage_limited": ("fixed", "Quiz answer on planned use"),
}

# Message templates by key. Model and goal descriptions are product-specific and have no default.
MESSAGE_TEMPLATES = {
    "recovery.retry": "Retry the payment after 3, 7 and 14 days.",
    "recovery.update_card": "Request a card from the billing country.",
    "recovery.switch_card": "Request a card other than the prepaid one.",
    "recovery.other_method": "Present other means of payment.",
    "recovery.finish_3ds": "Help with the bank's confirmation step.",
    "recovery.discount": "Grant {value}% off, one time only.",
    "engage.goal": "For {goal}, suggest {models}.",
    "engage.explore": "Suggest {models}.",
    "engage.blocked": "The content filter held back {value} of requests; explain what is allowed.",
    "engage.prompts": "{value} of requests completed; share example prompts.",
    "engage.generic": "Share a selection of recent work by other members.",
    "uplift.invol_high": "high (0.75+): one payment obstacle at most",
    "uplift.invol_medium": "medium (0.45-0.74): two payment obstacles",
    "uplift.invol_low": "low (0.20-0.44): three or more payment obstacles",
    "uplift.vol_blocked": "low (0.15-0.35): most requests hit the content filter",
    "uplift.vol_idle": "medium (0.40-0.60): no request so far",
    "uplift.vol_narrow": "high (0.65+): one model tried at most",
    "uplift.vol_other": "medium (0.40-0.60): already uses several models",
    "uplift.none": "n/a: not flagged",
}
