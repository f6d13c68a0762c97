SELECT * FROM branches
