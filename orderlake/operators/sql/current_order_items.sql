SELECT * FROM I
