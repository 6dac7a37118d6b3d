SELECT * FROM pos
