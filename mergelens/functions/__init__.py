"""Column expressions: pure, JVM-side building blocks for the operators."""

from mergelens.functions.columns import (
    ISO_INSTANT_REGEX,
    PULLS_URL_REGEX,
    agent_slug,
    days_between,
    is_finite_number,
    parse_instant,
    pr_number_from_url,
    repo_url_from_pulls_url,
    text_length,
    utc_hour,
)
