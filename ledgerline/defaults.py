"""Default moments of the operating calendar used by the jobs (naive UTC).

PREVIOUS_AS_OF is the state a one-step incremental job starts from, LOAD_TIME
the load time of a refresh, ORCHESTRATED_RUN_AT the start of the orchestrated
ingest-and-refresh run. GROUP_JOINED_AT is when a new consumer group joined the
topic, and MISSED_RUNS are the runs to make up for after a standstill;
REPAIRED_AT is the arrival time of records that are landed late.

TRIAL_SECRET is a made-up secret for trial runs of pseudonymised tables. Give
a secret of your own for tables that leave the team.
"""

PREVIOUS_AS_OF = "2026-03-20 00:00:00"
LOAD_TIME = "2026-03-29 12:00:00"
ORCHESTRATED_RUN_AT = "2026-04-01 00:00:00"
GROUP_JOINED_AT = "2026-03-28 00:00:00"
MISSED_RUNS = ("2026-03-30 00:00:00", "2026-03-31 00:00:00", "2026-04-01 00:00:00")
REPAIRED_AT = "2026-04-01 00:00:00"
TRIAL_SECRET = "trial runs only"
