SELECT * FROM O
