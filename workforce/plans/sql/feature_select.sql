SELECT Gender, Age, Position, Status FROM candidates
