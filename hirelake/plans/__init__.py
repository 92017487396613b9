"""Plans that compose operators into jobs: layer refreshes, backfills and runnable jobs."""
