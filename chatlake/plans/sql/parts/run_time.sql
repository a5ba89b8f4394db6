TIMESTAMP '2026-10-31 10:11:12'
