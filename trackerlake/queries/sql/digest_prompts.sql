SELECT * FROM prompts
