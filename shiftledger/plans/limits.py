"""Working-time thresholds used by audits and alerts, in minutes."""

# Work between these times of day earns the late-night premium.
NIGHT_START_MINUTE = 22 * 60
NIGHT_END_MINUTE = 5 * 60

# Monthly overtime: the standard limit, the threshold for the higher premium, and the limit
# on the average over two to six months.
MONTHLY_OVERTIME_LIMIT = 45 * 60
PREMIUM_OVERTIME_THRESHOLD = 60 * 60
AVERAGE_OVERTIME_LIMIT = 80 * 60

# Working over six hours requires the short break; over eight hours requires the long break.
SHORT_BREAK, SHORT_BREAK_AFTER = 45, 6 * 60
LONG_BREAK, LONG_BREAK_AFTER = 60, 8 * 60

MAX_SHIFT_MINUTES = 16 * 60
MIN_REST_MINUTES = 11 * 60
