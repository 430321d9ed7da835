SELECT DATE '2025-06-30' AS digest_date, repo, e'# Digest\n' || prompt AS digest
FROM prompts
