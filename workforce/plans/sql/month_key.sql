SELECT seq, strftime(PaymentDate, '%Y-%m') AS MonthYear FROM payroll
