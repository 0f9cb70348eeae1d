SELECT seq, EmployeeID, TrainingProgram, StartDate, EndDate, Status FROM trainings
