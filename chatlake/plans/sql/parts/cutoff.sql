TIMESTAMP '2026-04-28 10:11:12'
